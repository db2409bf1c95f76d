"""The corpus pipeline on small tables with odd rows."""

from __future__ import annotations

import os
import tempfile

import corpus_pipeline
from tests.llm.conftest import prose


def test_odd_documents_pass_through_all_stages(spark, corpus, odd_rows):
    root = tempfile.mkdtemp(prefix="pipeline-")
    question = prose(40, 5)
    rows = [*odd_rows, (20, prose(200, 3), "a"), (21, prose(200, 3) + " end", "b"), (22, f"so. {question}", "a")]
    docs = corpus(rows)
    docs.write.parquet(os.path.join(root, "documents.parquet"))
    spark.createDataFrame([(20, 0), (None, 1)], "doc_id long, toxic int").write.parquet(os.path.join(root, "labels.parquet"))
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(os.path.join(root, "benchmark.parquet"))
    out = corpus_pipeline.run(spark, root)
    assert set(out.columns) == {*docs.columns, "slot"}
    texts = {r.text for r in out.collect() if r.text and r.text.strip()}
    assert f"so. {question}" not in texts
    assert texts <= {r[1] for r in rows} and sum(t.startswith(prose(200, 3)) for t in texts) == 1

    none = tempfile.mkdtemp(prefix="pipeline-")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(os.path.join(root, f"{name}.parquet")).limit(0).write.parquet(os.path.join(none, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, none).count() == 0
