"""The pipeline from documents to training sequences, on a small made-up corpus."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from txnscope.llm.packing import training_sequences
from txnscope.llm.pii import mask_personal_data


def sequences(rows):
    """Each sequence's ids, and the ids of each piece by document."""
    whole, documents = defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == len(whole[row.sequence_id])
        whole[row.sequence_id] += np.frombuffer(row.ids, "<u4").tolist()
        documents[row.doc_id].append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
    assert all(len(ids) <= 4096 for ids in whole.values())
    return {doc_id: [token for _, ids in sorted(parts) for token in ids] for doc_id, parts in documents.items()}


def test_sequences_hold_the_masked_texts(spark, make_docs, prose, tmp_path, word_tokenizer):
    good = {i: f"{prose(i, 300 if i else 9000)} Write to someone{i}@example.org." for i in range(12)}
    item = prose(500, 40)
    rows = [*good.items(), (20, good[3]), (21, f"{prose(21, 200)} {item} {prose(22, 200)}"), (22, None), (23, ""), (24, "no " * 99)]
    docs = make_docs(rows).withColumns({"row_key": F.lit("own"), "_row_key": F.lit(1)})
    docs.unionAll(docs.where("doc_id = 4")).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    encode = Tokenizer.from_file(word_tokenizer).encode
    masked = {r.doc_id: r.text for r in mask_personal_data(make_docs(good.items())).collect()}
    assert not any("example.org" in text for text in masked.values())
    assert sequences(corpus_pipeline.run(spark, str(tmp_path)).collect()) == {
        i: [*encode(text, add_special_tokens=False).ids, 1] for i, text in masked.items()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).schema.names == docs.columns
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0


def test_repeated_and_null_rows_have_a_place_each(make_docs, prose, word_tokenizer):
    docs = make_docs([(1, prose(1, 50)), (1, prose(1, 50)), (1, prose(2, 50)), (None, None), (None, None), (3, "")])
    rows = training_sequences(docs, word_tokenizer).collect()
    assert len(rows) == 6 and len({(r.sequence_id, r.offset) for r in rows}) == 6
    assert training_sequences(docs.where("false"), word_tokenizer).count() == 0
