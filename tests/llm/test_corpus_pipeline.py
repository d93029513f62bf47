"""Every stage of the corpus pipeline does its work on all that the stage before it kept."""

import collections
import os
import re

import pytest

import corpus_pipeline
from strata.llm.graphs import stored
from strata.session import build_session
from strata.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.fixture(scope="module")
def stages():
    """The documents before the first stage and after each one, by name."""
    spark = build_session("strata-pipeline-tests", master="local[4]")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    results = {"documents": docs, "labels": labels}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = stored(stage(spark, docs, folder), f"test-{name}")
    return results


def texts(df):
    return {r.doc_id: r.text for r in df.select("doc_id", "text").collect()}


def test_stages_keep_the_columns(stages):
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["toxicity", "quality_rules", "near_duplicates", "repeated_passages", "packing"]
    for name in names[:-1]:
        assert stages[name].dtypes == stages["documents"].dtypes


def test_filters_drop_documents_and_change_none(stages):
    before = texts(stages["documents"])
    for name in ("toxicity", "quality_rules", "near_duplicates"):
        after = texts(stages[name])
        assert after and len(after) < len(before) and after.items() <= before.items()
        before = after


def test_toxicity_drops_toxic_rather_than_clean(stages):
    kept = texts(stages["toxicity"])
    share = collections.defaultdict(list)
    for row in stages["labels"].where("toxic is not null").collect():
        share[row.toxic].append(row.doc_id not in kept)
    dropped = {toxic: sum(gone) / len(gone) for toxic, gone in share.items()}
    assert dropped[1] > 0.5 and dropped[0] < 0.15


def test_one_document_of_each_near_duplicate_group_stays(stages):
    sets = {doc_id: shingles(text, 5) for doc_id, text in texts(stages["quality_rules"]).items()}
    holders = collections.defaultdict(list)
    for doc_id in sets:
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    group = {doc_id: doc_id for doc_id in sets}

    def top(doc_id):
        while group[doc_id] != doc_id:
            doc_id = group[doc_id]
        return doc_id

    for one, mine in sets.items():
        for other, common in collections.Counter(d for s in mine for d in holders[s] if d < one).items():
            if 100 * common >= 80 * (len(mine) + len(sets[other]) - common):
                low, high = sorted((top(one), top(other)))
                group[high] = low
    assert set(texts(stages["near_duplicates"])) == {doc_id for doc_id in sets if top(doc_id) == doc_id}


def test_repeated_passages_lose_their_later_copies(stages):
    before, after = texts(stages["near_duplicates"]), texts(stages["repeated_passages"])
    first, expected = {}, {}
    for doc_id in sorted(before):
        words = WORD.findall(before[doc_id] or "")
        gone = set()
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        for i, window in enumerate(windows):
            if first.setdefault(window, doc_id) < doc_id:
                gone.update(range(i, i + 50))
        left = [word for i, word in enumerate(words) if i not in gone]
        if left or not gone:
            expected[doc_id] = left
    assert {doc_id: WORD.findall(text or "") for doc_id, text in after.items()} == expected


def test_packing_places_every_document_once(stages):
    pieces, read, filled = stages["packing"].collect(), collections.Counter(), collections.Counter()
    for piece in pieces:
        read[piece.doc_id] += piece.length
        filled[piece.sequence_id] += piece.length
    assert read == {p.doc_id: p.doc_tokens for p in pieces}
    assert set(read) == set(texts(stages["repeated_passages"]))
    assert max(filled.values()) <= 2048
