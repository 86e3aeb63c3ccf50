"""Encoding equals that of the undivided text, and decoding gives the text back."""

import pytest

from tests.llm.rows import frame, odd_documents
from workforce.llm.tokens import decode_documents, encode_documents, encoding


@pytest.mark.parametrize("chunk, overlap", [(50, 12), (65_536, 1_024)])
def test_round_trip(spark, chunk, overlap):
    docs = odd_documents()
    rows = decode_documents(encode_documents(frame(spark, docs), None, chunk, overlap)).collect()
    encode = encoding(None).encode_ordinary
    want = sorted((str(d[0]), encode(d[1] or ""), (d[1] or "").encode()) for d in docs)
    assert sorted((str(r.doc_id), list(r.ids), bytes(r.decoded)) for r in rows) == want


def test_empty_table(spark):
    assert encode_documents(frame(spark, [])).collect() == []
