import pytest

from cadastra.plans import prepare as P
from cadastra.sources import raw as R
from cadastra.sources.extract_files import SALE_HEADERS, read_extract, read_extracts
from cadastra.sources.publish import read_published


def _written(folder, lines, header, files=1):
    """Text files that continue each other, each with the header."""
    folder.mkdir()
    size = -(-len(lines) // files)
    for i in range(files):
        own = lines[i * size:(i + 1) * size]
        (folder / f"part-{i:03d}.csv").write_text(
            "\n".join(";".join(x) for x in [header, *own]) + "\n", encoding="utf-8")
    return str(folder)


@pytest.fixture()
def extracts(tmp_path):
    """Made-up extracts: invented places, sales and buyers."""
    geography = [["84", "Invented Region", "01", "Invented Dep", f"0100{i}", f"Town {i}"] for i in range(1, 5)]
    population = [["01", f"00{i}", "1 200", "10", "1 210"] for i in range(1, 5)]
    sales = []
    for i in range(400):
        line = dict.fromkeys(SALE_HEADERS, "")
        line |= {"code_departement": "1", "code_commune": str(i % 5 + 1), "no_disposition": str(i),
                 "date_mutation": "2020-02-03", "nature_mutation": "Vente", "valeur_fonciere": f"{i},50",
                 "voie": 'RUE "DU TEST"'.replace('"', "") if i % 2 else ""}
        sales.append({**{SALE_HEADERS[c]: x for c, x in line.items()}, "Nom de l'acquereur": "INVENTED"})

    def write(name, files=1, backwards=False):
        step = -1 if backwards else 1
        header = list(sales[0])[::step]
        return {"dvf": _written(tmp_path / f"{name}-dvf", [[x[h] for h in header] for x in sales], header, files),
                "geography": _written(tmp_path / f"{name}-geo", [x[::step] for x in geography],
                                      list(R.REQUIRED["geography"])[::step], files),
                "population": _written(tmp_path / f"{name}-pop", [x[::step] for x in population],
                                       list(R.REQUIRED["population"])[::step], files)}
    return write


def test_ids_follow_the_lines_whatever_the_files(spark, extracts, scratch):
    small = spark.conf.get("spark.sql.files.maxPartitionBytes")
    models = []
    for name, files, backwards, size in (("one", 1, False, small), ("few", 3, True, small), ("cut", 4, False, "2k")):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            counts, rejected = P.prepare_source_files(spark, extracts(name, files, backwards), f"{scratch}/{name}")
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", small)
        assert rejected == 80 and {r["table_name"]: r["row_count"] for r in counts.collect()}["vente"] == 320
        sales = read_published(spark, f"{scratch}/{name}")["vente"].orderBy("id_vente").collect()
        models.append([tuple(r) for r in sales])
    assert [r[0] for r in models[0]] == list(range(1, 321))
    assert [r[2] for r in models[0]] == [i for i in range(400) if i % 5 != 4]
    assert models[0] == models[1] == models[2]


def test_every_line_has_its_place(spark, extracts):
    lines = read_extract(spark, extracts("places", 7)["dvf"], "dvf")
    assert [(r[R.ROW], int(r["no_disposition"])) for r in lines.orderBy(R.ROW).collect()] == [
        (i + 1, i) for i in range(400)]
    assert not any("acqu" in c for c in lines.columns)


def test_missing_files_and_headers_are_named(spark, extracts, tmp_path):
    paths = extracts("missing")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_extracts(spark, {**paths, "dvf": f"{tmp_path}/nowhere"})
    (tmp_path / "short.csv").write_text("Code commune;Voie\n1;A\n")
    with pytest.raises(R.MissingColumnsError, match="B/T/Q, Code departement, .*Valeur fonciere"):
        read_extracts(spark, {**paths, "dvf": f"{tmp_path}/short.csv"})
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(R.MissingColumnsError):
        read_extracts(spark, {**paths, "dvf": f"{tmp_path}/empty.csv"})
