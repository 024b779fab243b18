"""One text file per key: the same files on every file system, and no process started for each."""

from pathlib import Path

from pyspark.sql import functions as F

from timebill.sources import text_files, write_text_files

KEYS = ["plain", "a/b", "a=b", "100%", "tab\tline\nend", "q'\"#*:?", "{[^]}\\", "ключ é 😀", "~!@$&()+,;<>|`", "\x7f", "", None]


def contents(folder) -> dict[str, list[bytes]]:
    found = {d.name: [f.read_bytes() for f in d.iterdir() if not f.name.startswith(".")] for d in Path(folder).iterdir() if d.is_dir()}
    assert (Path(folder) / "_SUCCESS").exists()
    return found


def test_same_files_as_a_partitioned_table(spark, tmp_path, monkeypatch):
    texts = ["third", "", None, "two\nlines", "Итого 😀"]
    rows = spark.createDataFrame([(key, -at, text) for key in KEYS if key != "" for at, text in enumerate(texts)]
                                 + [("", 1, "without a key")], "name string, place int, text string")
    write_text_files(rows, "name", "place", str(tmp_path / "own"))
    monkeypatch.setattr(text_files, "local_path", lambda *_: None)
    write_text_files(rows, "name", "place", str(tmp_path / "table"))
    got = contents(tmp_path / "own")
    assert got == contents(tmp_path / "table")
    assert len(got) == len(KEYS) - 1 and got["name=plain"] == ["Итого 😀\ntwo\nlines\n\n\nthird\n".encode()]
    back = {row.name for row in spark.read.text(str(tmp_path / "own")).select("name").distinct().collect()}
    assert back == set(KEYS) - {""}


def test_files_need_no_process_each(spark, tmp_path):
    def faults_of_ended_processes() -> int:
        pid = spark._jvm.java.lang.ProcessHandle.current().pid()
        return int(Path(f"/proc/{pid}/stat").read_text().rpartition(")")[2].split()[8])

    rows = spark.range(300).select(F.col("id").cast("string").alias("name"), F.lit(1).alias("place"), F.lit("text").alias("text"))
    before = faults_of_ended_processes()
    write_text_files(rows, "name", "place", str(tmp_path / "out"))
    faults = faults_of_ended_processes() - before
    assert len(list((tmp_path / "out").glob("name=*"))) == 300
    assert faults < 300 * 20  # a process has more page faults than that, and a few others may end meanwhile
