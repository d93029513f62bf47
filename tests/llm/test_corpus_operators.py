"""Corpus operators against brute-force versions on small invented rows."""

import base64
import collections
import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import (byte_bpe, jaccard, main_text, packing, quality, substrings, suffixes, token_files, tokens,
                        toxicity, vector_pairs)
from strata.session import build_session, new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXT = "doc_id long, text string, row string, score string"


@pytest.fixture(scope="module")
def spark():
    return build_session("strata-corpus-tests", master="local[4]")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: near copies, shared passages, repeated rows, null ids and texts, odd white space."""
    pick = random.Random(4)
    words = [a + b for a in ("ka", "lo", "mi", "ré", "日") for b in ("n", "ta", "su", "ve,", "ß")]
    passage = " ".join(pick.choice(words) for _ in range(70))
    out = []
    for i in range(40):
        body = [pick.choice(words) for _ in range(pick.choice([1, 2, 5, 30, 120]))]
        if i % 3 == 0:
            body.insert(pick.randrange(len(body)), passage)
        out.append((i, " ".join(body)))
        if i % 4 == 0:
            body[0] = "changed"
            out.append((100 + i, "\n".join(body)))
    out += [(200, out[3][1]), (200, out[3][1]), (201, None), (202, ""), (203, " \t\n"), (None, passage), (204, "x\x0by\x1cz" * 99)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "own", "own") for row in rows], TEXT)


def found(df):
    return collections.Counter(map(tuple, df.collect()))


def earliest(units, rows, length):
    first = {}
    for (doc_id, _), unit in zip(rows, units):
        if doc_id is not None:
            for i in range(len(unit) - length + 1):
                key = tuple(unit[i:i + length])
                first[key] = min(first.get(key, (doc_id, i)), (doc_id, i))
    return first


def test_repeated_passages(docs, rows):
    units = [WORD.findall(text or "") for _, text in rows]
    first, expected = earliest(units, rows, 50), collections.Counter()
    for (doc_id, _), unit in zip(rows, units):
        gone = set()
        for i in range(len(unit) - 49 if doc_id is not None else 0):
            if first[tuple(unit[i:i + 50])][0] < doc_id:
                gone |= set(range(i, i + 50))
        expected[doc_id, len(unit), len(gone), tuple(w for i, w in enumerate(unit) if i not in gone), "own"] += 1
    result = substrings.remove_repeated_passages(docs).collect()
    assert expected == collections.Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(WORD.findall(r.text or "")), r.row) for r in result)
    assert any(r.n_removed for r in result)


def test_repeated_bytes(docs, rows):
    units = [(text or "").encode() for _, text in rows]
    first, expected = earliest(units, rows, 100), collections.Counter()
    for (doc_id, _), unit in zip(rows, units):
        gone = set()
        for i in range(len(unit) - 99 if doc_id is not None else 0):
            if first[tuple(unit[i:i + 100])] < (doc_id, i):
                gone |= set(range(i, i + 100))
        kept = bytes(b for i, b in enumerate(unit) if i not in gone)
        expected[doc_id, len(unit), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()] += 1
    assert found(suffixes.remove_repeated_bytes(docs)) == expected


@pytest.mark.parametrize("n, percent, block", [(3, 90, 10 ** 6), (5, 80, 10 ** 6), (2, 60, 300), (2, 45, 300)])
def test_near_duplicate_groups(docs, rows, monkeypatch, n, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_ELEMENTS", block)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(lower))
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and None not in (rows[i][0], rows[j][0]) and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    expected = collections.Counter((d, len(s), smallest[g]) for (d, _), s, g in zip(rows, sets, group))
    assert found(jaccard.near_duplicate_groups(docs, n=n, percent=percent)) == expected


def test_quality_measures(docs, rows):
    expected = collections.Counter()
    for doc_id, text in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        keys = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = collections.Counter(keys)
        repeated = {i + k for i, key in enumerate(keys) if count[key] > 1 for k in range(3)}
        expected[doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                 len(lines) - len(set(lines)), len(repeated)] += 1
    result = quality.judge_quality(docs).collect()
    assert collections.Counter(tuple(r)[:6] for r in result) == expected
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in result)
    assert quality.keep_quality(docs).count() == sum(r.kept for r in result)


def test_byte_bpe_matches_the_library(docs, rows):
    import tiktoken

    content = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    expected = collections.Counter()
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        expected[doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                 hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert found(byte_bpe.round_trip(docs)) == expected
    long = "ab" * 20000 + "a" * 9999
    assert byte_bpe.codec(content).encode(long).tolist() == library.encode_ordinary(long)


def library_ids(rows, name, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))
    tokenizer.encode_special_tokens = True
    return [(d, np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], "<u4")) for d, t in rows]


def test_many_pieces_are_merged_together(monkeypatch):
    content = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()
    bpe, looked = byte_bpe.codec(content), []
    lowest = byte_bpe.RankQueue.lowest
    monkeypatch.setattr(byte_bpe.RankQueue, "lowest", lambda queue: looked.append(lowest(queue)) or looked[-1])
    pieces = [b" thonlyren", b"", b"xq" * 40, b" the"]
    alone = [bpe.merge([piece])[0].tolist() for piece in pieces]
    searches = len(looked)
    ids, ends = bpe.merge(pieces * 50)
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == alone * 50
    assert len(looked) <= 2 * searches


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_as_in_their_text(name):
    from tokenizers import Tokenizer

    # parts invented for the test: contractions, composing marks, white space of all kinds, other scripts
    parts = ["a", "the", "S", "É", "ß", "÷", "ł", "Σ", "İ", "H", "\u0331", "\u0301", "'", "'s", "’", " ", "  ", "\n", "\n\n",
             "\t", "\r\n", "\xa0", "\u3000", "\u2003", "\x85", ".", "%%", "12", "½", "привет", "漢字", "😀", "=", "\u0338", "\x1c"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 20))) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))
    memory = tokens.library_memory(tokens.read_definition(None, name).decode(), "<u4")
    assert [x.tolist() for x in memory.ids(pa.array(texts))] == [
        x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def test_frequent_pieces_are_encoded_once(monkeypatch):
    encoded = []
    memory = tokens.PieceMemory(lambda pieces: encoded.extend(pieces) or [b"\1\0"] * len(pieces), "uint16")
    monkeypatch.setattr(tokens, "MEMORY_PIECES", 3)
    for number in range(9):
        assert len(memory.ids(pa.array([f"the new{'xyz'[number % 3] * number}, the", None]))[0]) == 4
    assert encoded.count(" the") == encoded.count("the") == encoded.count(",") == 1


def test_token_files_read_back(spark, docs, rows):
    manifest = token_files.write_token_files(docs, new_work_dir(spark, "test-tokens"), length=64)
    result = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert collections.Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in result) == collections.Counter(
        (d, len(ids), zlib.crc32(ids.tobytes())) for d, ids in library_ids(rows, "byte_bpe_50k.json", 2))
    assert [r.start for r in result] == np.cumsum([0] + [r.n_tokens for r in result])[:-1].tolist()
    ids = [r.doc_id for r in result if r.doc_id is not None]
    assert ids == sorted(ids)


def test_token_files_mark_padding_with_a_bit(spark, docs):
    file = token_files.write_token_files(docs.limit(20), new_work_dir(spark, "test-bits"), length=64).first()
    with pa.memory_map(file.path.removeprefix("file:") + ".arrow") as source:
        batch = pa.ipc.open_file(source).get_batch(0)
        assert batch["mask"].flatten().nbytes * 16 == batch["ids"].flatten().nbytes


def test_packing_places_every_id_once(docs, rows):
    result = packing.pack_documents(docs, capacity=256, docs_per_group=30).collect()
    expected = collections.Counter()
    for doc_id, ids in library_ids(rows, "word_bpe_49k.json", 1):
        for at in range(0, len(ids), 256):
            expected[doc_id, at, len(ids[at:at + 256]), zlib.crc32(ids[at:at + 256].tobytes()), len(ids)] += 1
    assert collections.Counter(tuple(r)[:5] for r in result) == expected
    sequences = collections.defaultdict(list)
    for r in result:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256


def test_toxicity_generalises_to_unseen_spellings(spark):
    """The insults are invented for this test; the scored spellings are not among the training texts."""
    pick = random.Random(2)
    plain = [a + b + c for a in ("ba", "de", "fi") for b in ("no", "ru", "lim") for c in ("ta", "ges", "po")]
    texts = [" ".join(pick.choice(plain) for _ in range(60)) for _ in range(400)]
    toxic = [int(i % 4 == 0) for i in range(400)]
    texts = [t + " " + pick.choice(["snorkwit", "snorkwits", "grumblefool"]) if bad else t for t, bad in zip(texts, toxic)]
    model = toxicity.fit_toxicity(texts, toxic)
    probe = [" ".join(plain), " ".join(plain) + " snorkwitz " + " ".join(plain), None, ""]
    score = [r[0] for r in spark.createDataFrame([(t,) for t in probe], "text string")
             .select(toxicity.toxicity_score(quality.F.col("text"), model)).collect()]
    assert score[1] > 0.7 > max(score[0], score[2], score[3])
    assert toxicity.fit_toxicity(["a"], [1]) is None


def test_near_vectors(spark):
    random_ = np.random.default_rng(3)
    base = random_.normal(size=(12, 8))
    points = np.repeat(base, 30, axis=0) + random_.normal(size=(360, 8)) * np.repeat([0.05, 0.3, 0.4], 120)[:, None]
    points[5] = points[4]
    rows = [(i, x.tolist(), i % 2) for i, x in enumerate(points)]
    rows += [(400, None, 1), (401, [0.0] * 8, 1), (402, [float("nan")] * 8, 1), (403, points[0].tolist(), None)]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(360)[:, None] % 2 == np.arange(360) % 2)
    np.fill_diagonal(near, False)
    component = np.arange(360)
    for _ in range(360):
        component = np.minimum(component, np.where(near, component, 999).min(axis=1))
    expected = {(i, int(near[i].sum()), int(component[i]), bool(component[i] == i)) for i in range(360)}
    expected |= {(i, 0, i, True) for i in range(400, 404)}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    vector_pairs.BLOCK, block = 70, vector_pairs.BLOCK
    try:
        assert set(found(vector_pairs.embedding_groups(vectors))) == expected
    finally:
        vector_pairs.BLOCK = block


@pytest.mark.parametrize("size, noise", [(48, 0.02), (48, 1.0), (3, 0.05)])
def test_linked_pairs_equal_brute_force(size, noise):
    random = np.random.default_rng(5)
    centers = random.normal(size=(60, size))
    points = centers[random.integers(0, 60, 900)] + noise * random.normal(size=(900, size))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = {tuple(x) for x in np.argwhere(np.triu(unit @ unit.T >= 0.93, 1)).tolist()}
    root, found = np.arange(900), []
    for i, j in vector_pairs.linked_pairs(points, None, 0.93):
        found += zip(np.minimum(i, j).tolist(), np.maximum(i, j).tolist())
        root = vector_pairs.join_roots(root, i, j)
    assert len(found) == len(expected) and set(found) == expected
    smallest = list(range(900))
    while any(smallest[i] != smallest[j] for i, j in expected):
        for i, j in expected:
            smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    assert root.tolist() == smallest


def test_linked_pairs_compare_small_clusters_apart():
    random = np.random.default_rng(6)
    cluster = random.permutation(np.repeat(np.arange(90), 10))
    points = random.normal(size=(90, 64))[cluster] + 0.02 * random.normal(size=(900, 64))
    compared = list(vector_pairs.linked_pairs(points, None, 0.93))
    assert sum(len(i) for i, _ in compared) == 90 * 45
    assert all(len({*cluster[i], *cluster[j]}) == 1 for i, j in compared)


def test_main_text():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home page</a></nav>
      <div class="ad">Cheap shoes for all of you</div><article><h1>Frost &amp; ice</h1><p>The lake froze <b>over</b> last
      night.<br>Skaters came early.<p>It stays cold.</p></article><section class="comments"><p>Nice lake, I like it a lot.
      </p></section><footer>Imprint</footer></body></html>"""
    assert main_text.main_text(page) == "Frost & ice\nThe lake froze over last night. Skaters came early.\nIt stays cold."
    assert main_text.main_text(None) == main_text.main_text("") == ""


@pytest.mark.parametrize("page, text", [
    ('<article><p>See <a href="/r">the report</a> now</p>{}</article>', "See the report now"),
    ("<article><section><p>The lake froze over last night.</p></section>{}</article>", "The lake froze over last night."),
    ('<div class="site"><article><p>The lake froze over last night.</p></article>{}</div>', "The lake froze over last night."),
    ("<article><header><h1>Ice</h1></header><p>The lake froze.</p>{}</article>", "Ice\nThe lake froze."),
    ('<body class="has-sidebar"><article><p>The lake froze over last night.</p></article>{}', "The lake froze over last night."),
    ("<article><p>Press</p><button>Start</button><label>Your speed</label><p>and skate.</p>{}</article>",
     "Press\nStart\nYour speed\nand skate."),
])
def test_main_text_keeps_links_sections_and_wrapped_articles(page, text):
    around = ('<nav><a href="/">Home page</a></nav><ul class="menu"><li><a href="/n">All the news</a></li></ul>'
              '<section class="comments"><p>Nice lake, <a href="/me">I</a> like it a lot.</p></section>')
    assert main_text.main_text(page.format(around)) == text
    assert main_text.main_text(around + page.format("")) == text


@pytest.mark.parametrize("page, text", [
    ('<div class="content has-sidebar"><article><p>The lake froze over last night.</p></article></div>',
     "The lake froze over last night."),
    ('<div class="post comments-open"><h1>Ice</h1><p>The lake froze over last night.</p></div>',
     "Ice\nThe lake froze over last night."),
    ('<div class="sidebar"><main><p>The lake froze over last night and skaters came early.</p></main></div>',
     "The lake froze over last night and skaters came early."),
    ('<div class="modal popup">Join our letter and win a prize</div><article><p>The lake froze over.</p></article>'
     '<div class="popup">One more thing before you go</div>', "The lake froze over."),
])
def test_no_single_name_decides_over_a_page(page, text):
    assert main_text.main_text(page) == text


def test_unclosed_tags_take_linear_time():
    for tag in ("<div>", "<p><b>", "<i></b>", '<div class="a b">'):
        assert main_text.main_text("<article><p>The lake froze.</p></article>" + tag * 100_000) == "The lake froze."
    assert main_text.main_text("<div>" * 100_000 + "The lake froze.") == "The lake froze."


def test_jaccard_signatures_meet_at_every_threshold():
    """Invented random sets: linked ones share a signature, also where their sizes lie several bands apart."""
    import pyarrow as pa
    pick = random.Random(9)
    for percent in (45, 60, 80):
        texts = []
        for _ in range(300):
            words = [f"w{pick.randrange(10 ** 9)}" for _ in range(pick.randrange(2, 200))]
            texts += [" ".join(words), " ".join(words[:max(1, -(-len(words) * percent // 100))])]
        sets = jaccard.ShingleSets(pa.array(texts), 1)
        for holders in (np.zeros(jaccard.COUNTERS, int), np.array([pick.randrange(9) for _ in range(jaccard.COUNTERS)])):
            found, owner = jaccard.signatures(sets, percent, holders)
            for i in range(0, len(texts), 2):
                assert set(found[owner == i]) & set(found[owner == i + 1])


def test_a_shared_passage_does_not_tie_long_texts_together():
    """Invented long texts around one passage: few of them share a signature."""
    import pyarrow as pa
    pick = random.Random(5)
    passage = [f"p{i}" for i in range(50)]
    texts = [" ".join([f"w{pick.randrange(10 ** 9)}" for _ in range(3000)] + passage) for _ in range(60)]
    found, owner = jaccard.signatures(jaccard.ShingleSets(pa.array(texts), 5), 80, np.zeros(jaccard.COUNTERS, int))
    holders = collections.Counter(found[np.unique(np.stack([found.view(np.int64), owner]), axis=1, return_index=True)[1]])
    assert sum(n - 1 for n in holders.values()) <= 10


def test_empty_tables(spark, docs):
    empty = docs.where("false")
    for result in (substrings.remove_repeated_passages(empty), suffixes.remove_repeated_bytes(empty),
                   jaccard.near_duplicate_groups(empty), quality.judge_quality(empty), byte_bpe.round_trip(empty),
                   packing.pack_documents(empty),
                   token_files.read_token_files(token_files.write_token_files(empty, new_work_dir(spark, "test-empty")))):
        assert result.count() == 0
