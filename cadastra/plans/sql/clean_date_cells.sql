-- Sale-date cells of every raw sale line.
SELECT source_row, (CASE WHEN regexp_extract((CASE WHEN regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1) <> '' THEN CAST(try_strptime(regexp_extract((CASE WHEN regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$', 1), '%Y-%m-%d') AS DATE) WHEN regexp_extract((CASE WHEN regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) <> '' THEN coalesce(CAST(try_strptime(regexp_extract((CASE WHEN regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || regexp_extract((CASE WHEN regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) || '-' || regexp_extract((CASE WHEN regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), '%Y-%m-%d') AS DATE), CAST(try_strptime(regexp_extract((CASE WHEN regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || regexp_extract((CASE WHEN regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) || '-' || regexp_extract((CASE WHEN regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' OR lower(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('nan', 'none', 'nat') THEN NULL WHEN regexp_full_match(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+\.0') THEN left(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), length(regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) - 2) ELSE regexp_replace(date_mutation, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), '%Y-%m-%d') AS DATE)) END) AS date_mutation
FROM dvf_source
