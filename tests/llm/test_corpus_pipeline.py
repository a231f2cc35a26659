"""The whole pipeline: what it keeps is packed once and whole."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from repotrend.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_kept_document_is_packed_once_and_whole(spark, data_dir, tables):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    folder = os.path.join(data_dir, tables)
    docs = read_table(spark, folder, "documents")
    made = defaultdict(list)
    for row in corpus_pipeline.run(spark, folder).collect():
        made[row["doc_id"]].append((row["start"], row["ids"]))
    encoded = Counter()
    for row in docs.collect():
        ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        encoded[row["doc_id"], b"".join(i.to_bytes(4, "little") for i in ids)] += 1
    kept = {(doc, b"".join(ids for _, ids in sorted(parts))) for doc, parts in made.items()}
    assert len(kept) > docs.count() // 2 and kept <= set(encoded)
    toxic = read_table(spark, folder, "labels").where("toxic = 1").select("doc_id").collect()
    assert len({r["doc_id"] for r in toxic} & set(made)) <= len(toxic) // 2
