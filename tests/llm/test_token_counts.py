import random
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pytest

from fareloom.llm.token_counts import count_tokens, list_token_files
from tests.llm.support import create_corpus_df

EOS_TOKEN_ID = 258
FILES_SCHEMA = "path string, length long"


def reference_document_spans(token_ids: list[int]) -> list[tuple]:
    spans, start = [], 0
    for offset, token_id in enumerate(token_ids):
        if token_id == EOS_TOKEN_ID:
            spans.append((len(spans), start, offset - start, True))
            start = offset + 1
    return spans + [(len(spans), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 16), ("<u4", 7), ("<u4", 2**22)]
)
def test_count_tokens_merges_document_spans_across_blocks(
    spark, tmp_path, dtype, block_tokens
):
    rng = random.Random(1)
    files = {
        "mixed 100%+.bin": rng.choices([EOS_TOKEN_ID, 512, 1, 9, 9, 9], k=500),
        "long.bin": [7] * 300
        + [EOS_TOKEN_ID, EOS_TOKEN_ID]
        + [7] * 14
        + [EOS_TOKEN_ID],
        "open.bin": [7] * 48,
        "bare.bin": [EOS_TOKEN_ID],
        "empty.bin": [],
    }
    for name, token_ids in files.items():
        np.array(token_ids, dtype).tofile(tmp_path / name)
    actual = count_tokens(
        list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID, dtype, block_tokens
    ).collect()
    expected = [
        (name, *span)
        for name, token_ids in files.items()
        for span in reference_document_spans(token_ids)
    ]
    assert sorted((Path(unquote(row.path)).name, *row[1:]) for row in actual) == sorted(
        expected
    )


def test_count_tokens_handles_duplicate_null_empty_and_misaligned_listings(
    spark, tmp_path
):
    np.array([5, 6, EOS_TOKEN_ID], "<u2").tofile(tmp_path / "one.bin")
    path = (tmp_path / "one.bin").as_uri()
    files_df = create_corpus_df(
        spark, [(path, 6), (path, 6), (None, 4), ("nowhere", None)], FILES_SCHEMA
    )
    assert count_tokens(files_df, EOS_TOKEN_ID).collect() == [(path, 0, 0, 2, True)]
    assert (
        count_tokens(create_corpus_df(spark, [], FILES_SCHEMA), EOS_TOKEN_ID).collect()
        == []
    )
    with pytest.raises(Exception, match="whole ids"):
        count_tokens(files_df, EOS_TOKEN_ID, "<u4")
