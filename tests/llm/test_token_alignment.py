"""Alignment of two tokenizers against a plain version with the tokenizers' own libraries."""

import collections
import os
import random

import numpy as np
import pytest

from podium.llm import token_alignment


@pytest.fixture(scope="module")
def pair():
    return token_alignment.load_pair()


def aligned(texts):
    """Both token lists, groups and linked id pairs of each text, one token at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, pre_tokenizers
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    byte = {c: ord(c) for c in letters if ord(c) < 256}
    byte |= dict(zip([c for c in letters if ord(c) > 255], [b for b in range(256) if b not in byte.values()]))
    out = {}
    for key, text in texts:
        out[key] = [], [], [], []
        if not text:
            continue
        a = first.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(byte[c] for c in token)) for i, token in zip(a.ids, a.tokens)]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
        if not all(b"".join(token for _, token in own) == (" " + text).encode() for own in (a, b)):
            continue
        groups, links, at, left, right, rest = [], [], [0, 0], [], [], b[::-1]
        for i, token in a:
            at[0] += len(token)
            left.append(i)
            while rest and at[1] + len(rest[-1][1]) <= at[0]:
                j, token = rest.pop()
                at[1] += len(token)
                right.append(j)
            if at[0] == at[1]:
                groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
                links.append((i, right[-1]))
                left, right = [], []
        out[key] = a, b, groups, links
    return out


# Texts made up for the test.
ODD = ["<|endoftext|> is plain", " leading", "trailing  ", "a▁mark", "\ttab\r\nline", "\x00zero", "1234567890123", "don't we'll",
       "é é ﬁ", "\U0001f468‍\U0001f469", "<s> <unk>", " nbsp em", "aaaaaaaaaaaaaaaaaaaaaaaaaaa" * 9]


def test_alignment_matches_plain_version(spark, docs, texts, no_docs, pair):
    texts = texts + [(100 + i, text) for i, text in enumerate(ODD)] + [(0, "again the same id")]
    want = [aligned([row])[row[0]] for row in texts]
    table = spark.createDataFrame([(i, t, "old") for i, t in texts], "doc_id long, text string, links string")
    found = token_alignment.align(table, pair)
    digest = lambda key, a, b, groups: (key, a, b, len(groups), ";".join(groups))
    assert sorted(tuple(r)[:5] for r in found.collect()) == sorted(
        digest(key, len(a), len(b), groups) for (key, _), (a, b, groups, _) in zip(texts, want))
    assert sum(not a for a, *_ in want) == 3

    counts = token_alignment.link_counts(found, pair)
    seen = collections.Counter(link for *_, links in want for link in links)
    assert {(int(pair.left[i]), int(pair.right[i])): int(counts[i]) for i in np.flatnonzero(counts)} == seen
    highest = collections.Counter()
    for (_, b), n in seen.items():
        highest[b] = max(highest[b], n)
    scored = token_alignment.score_links(found, pair, counts).collect()
    assert sorted((r.doc_id, r.n_links, r.n_best, r.count_sum) for r in scored) == sorted(
        (key, len(links), sum(seen[x] == highest[x[1]] for x in links), sum(seen[x] for x in links))
        for (key, _), (*_, links) in zip(texts, want))
    assert token_alignment.align(no_docs, pair).count() == 0


def test_common_ends():
    draw = random.Random(2)
    for share in (0.02, 0.3, 0.9):
        a, b = ([i for i in range(1, 3000) if draw.random() < share] + [3000] for _ in range(2))
        inner = sorted({0, 3000, *draw.sample(sorted(set(a) & set(b)), 1)})
        found = token_alignment.common_ends(*map(np.array, (a, b, inner[:-1], inner[1:])))
        assert found.tolist() == sorted(set(a) & set(b))


def test_stored_documents(spark, small):
    rows = token_alignment.document_alignment(spark, small).collect()
    assert all(r.n_links == r.n_groups and 0 <= r.n_best <= r.n_links <= r.count_sum for r in rows)
    assert all((r.groups_sha256 == "") == (r.n_a == 0) for r in rows) and len(rows) > 100
