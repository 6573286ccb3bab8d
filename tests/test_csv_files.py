"""CSV files on disk: what the files hold and what reads back.  All texts are made up."""

from pathlib import Path

from ordercraft.sources.csv_files import read_csv, write_csv


def test_any_text_reads_back_and_edge_spaces_are_quoted(spark, tmp_path):
    texts = [" edge ", "a,b", 'say "hi"', "two\nlines", "car\rriage", "both\r\nbreaks", "", None, "plain", "été"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id bigint, text string").repartition(3)
    for _ in range(2):  # the second run replaces the first
        write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect())) == list(enumerate(texts))
    files = [p.read_bytes().decode("utf-8") for p in Path(tmp_path / "out").glob("part-*")]
    assert files and all(f.startswith("id,text\n") for f in files)
    assert any('0," edge "\n' in f for f in files)


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "id bigint, text string")
    write_csv(df, str(tmp_path / "out"))
    assert read_csv(spark, str(tmp_path / "out"), df.schema).count() == 0
