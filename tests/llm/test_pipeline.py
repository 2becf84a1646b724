"""The whole way from raw documents to token ids over the smallest tables."""

import base64
import os

import tiktoken

import corpus_pipeline
from repopulse.llm.byte_bpe import SPLIT_PATTERN
from repopulse.sources.tables import read_table


def test_stages_hand_on_whole_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    given = {r.doc_id: r for r in read_table(spark, folder, "documents").collect()}
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.columns == [*read_table(spark, folder, "documents").columns, "token_ids"]
    rows = encoded.collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(rows) > len(given) / 2
    for r in rows:
        assert r.source == given[r.doc_id].source
        assert library.decode(r.token_ids) == (r.text or "")
        # Line dedup takes lines out and adds none.
        assert set((r.text or "").split("\n")) <= set((given[r.doc_id].text or "").split("\n"))
    texts = {r.doc_id: r.text for r in rows}
    assert len(set(texts.values())) == len(texts)
