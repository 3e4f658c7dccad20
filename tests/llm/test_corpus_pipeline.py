"""The stages one after the other."""

from __future__ import annotations

import os
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)


def test_stages_keep_columns_and_remove_their_share(spark, documents, tables_dir):
    import corpus_pipeline

    docs, rows = documents, [documents.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables_dir)
        assert docs.dtypes == documents.dtypes, name
        rows.append(docs.count())
    assert rows[0] > rows[1] == rows[2] > rows[3] > rows[4] > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables_dir).count() >= rows[4]


def test_odd_documents_pass(spark, odd_documents, no_documents, tables_dir):
    import corpus_pipeline

    for docs in (odd_documents, no_documents):
        columns = docs.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, tables_dir)
            assert docs.columns == columns
        corpus_pipeline.STAGES[-1][1](spark, docs, tables_dir).count()
