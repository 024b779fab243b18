"""Every stage of the corpus pipeline on odd rows, with columns whose names could clash."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import ODD_TEXTS

CLASHING = ["_holder", "_dropped", "_lines", "_kept", "_chosen", "_label", "quality_score", "n_replaced", "n_lines", "component_id"]


def test_stages_keep_columns_and_clean_documents(spark, docs, tmp_path):
    draw = random.Random(4)

    def prose():
        return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(3, 9))) for _ in range(80))

    shared, copied = "This made-up line stands in many of the documents", prose()
    texts = [prose() + "\n" + shared for _ in range(30)] + ["$$ ## " * 60 for _ in range(30)] + [copied] * 2  # fewer than share a line
    texts += ["Write to jane@firm.example about it. " + prose()]
    rows = docs([*enumerate(texts), *((100 + i, t) for i, t in enumerate(ODD_TEXTS)), (None, prose()), (None, None)])
    rows = rows.withColumns({name: F.lit(i) for i, name in enumerate(CLASHING)})
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    kept = [rows]
    for number, stage in enumerate(stages[:-1]):
        path = str(tmp_path / f"stage{number}")
        stage(spark, kept[-1], str(tmp_path)).write.parquet(path)
        kept.append(spark.read.parquet(path))
        assert kept[-1].columns == rows.columns
        assert all(kept[-1].where(F.col(name) != i).isEmpty() for i, name in enumerate(CLASHING))
        assert stage(spark, rows.limit(0), str(tmp_path)).count() == 0
    good, lines, copies, private = ({r.doc_id: r.text for r in k.collect()} for k in kept[1:])
    assert set(range(30)) < set(good) and not set(range(30, 60)) & set(good)
    assert sum(shared in (text or "") for text in lines.values()) == 1
    assert [i for i in (60, 61) if i in copies] == [60] and set(range(30)) < set(copies) and None in copies
    assert "jane@firm.example" not in private[62] and "@" in private[62]
    assert stages[-1](spark, kept[-1], str(tmp_path)).select("doc_id").distinct().count() == len(private)
