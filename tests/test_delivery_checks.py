from pyspark.sql import functions as F

from cadastra import contract
from cadastra.operators import quality as Q
from cadastra.plans.delivery_checks import check_delivery, delivery_measures
from cadastra.sources.tables import Model


def full_check(spark, frames):
    """The same measures from all rows at once."""
    model = Model.from_frames(spark, frames)
    out = {}
    for r in Q.all_key_stats(model, contract.FACTS).collect():
        out |= {(m, r["table_name"]): r[m] for m in (
            "null_keys", "duplicate_keys", "surplus_rows", "duplicated_rows")}
        out["row_count", r["table_name"]] = r["rows"]
    for r in Q.orphan_checks_combined(model).collect():
        if r["check_name"].startswith(contract.FACTS):
            out |= {(m, r["check_name"]): r[m] for m in ("orphan_rows", "orphan_values")}
    return out


def test_measures_equal_a_full_check_after_each_delivery(spark, odd, scratch):
    model = Model(spark, odd)
    loaded = {t: model[t] for t in ("commune", "type_local")}
    check_delivery(spark, scratch, 0, loaded)
    expected = {}
    # Sales come before most of their properties, then rows are sent again.
    for delivery, (bien, vente) in enumerate(((0, None), (1, 2), (2, 0), (0, 0)), 1):
        new = {t: model[t].where(F.coalesce(F.col(contract.PRIMARY_KEYS[t]) % 3, F.lit(0)) == part)
               for t, part in (("bien", bien), ("vente", vente)) if part is not None}
        check_delivery(spark, scratch, delivery, new)
        for table, rows in new.items():
            loaded[table] = loaded[table].unionByName(rows) if table in loaded else rows
        if delivery != 3:
            expected[delivery] = full_check(spark, loaded)
    check_delivery(spark, scratch, 4, new)  # repeated after a stop
    found = {}
    for r in delivery_measures(spark, scratch).collect():
        found.setdefault(r["delivery"], {})[r["check_name"], r["table_name"]] = r["measure"]
    assert {k: found[k] for k in expected} == expected
    assert found[4]["duplicate_keys", "bien"] > 1000
