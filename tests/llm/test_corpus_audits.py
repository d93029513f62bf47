"""Source divergence, filter interaction and personal data against brute-force versions on small invented rows."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm import divergence, filter_audit, jobs, personal_data
from strata.session import build_session, new_work_dir

DOCS = "doc_id long, text string, lang string, source string, n string, part string, mask string, at string, value string"
LABELS = "doc_id long, quality int, toxic int, mask string"


@pytest.fixture(scope="module")
def spark():
    return build_session("strata-corpus-audits", master="local[4]")


@pytest.fixture(scope="module")
def rows():
    """Invented texts in two languages: repeated rows and texts, null columns, symbols, capitals, one very long text."""
    pick = random.Random(7)
    words = ["Ka", "lo", "mi", "ré", "日本", "VE", "su#", "na", "to", "x1y", "É", "é"] + [a + b for a in "bdfg" for b in "aeiou"]
    out = []
    for i in range(90):
        text = " ".join(pick.choice(words[:pick.choice([3, 12, 32])]) for _ in range(pick.choice([1, 5, 40, 130])))
        out.append((i, text, pick.choice(["en", "de", "en", None, ""]), pick.choice(["a", "b", "c", "é", None])))
    out += [(i + 100, out[i % 7][1], "en", "b") for i in range(20)] + [out[3], out[3]]
    out += [(300, None, "en", "a"), (301, "", "fr", "only"), (302, " \t\n", None, None), (None, out[0][1], "en", "a"),
            (None, out[0][1], "en", "a"), (303, "na to " * 40_000, "en", "long")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "own", "own", "own", "own", "own") for row in rows], DOCS)


def test_source_divergence(docs, rows):
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
        sources[lang or ""].add(source or "")
    expected = set()
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(count):
            size = sum(count[t] for t in kept) + len(kept)
            return [1 + 10 ** 9 * (count[t] + 1) // size for t in kept]

        p = {name: shares(counts[lang, name]) for name in names}
        q = shares(sum((counts[lang, name] for name in names), Counter()))
        for name in names:
            parts = {"pair": [(-sum((x - y) ** 2 // y for x, y in zip(p[name], p[other])), other) for other in names - {name}],
                     "term": [(-((x - y) ** 2 // y), term) for x, y, term in zip(p[name], q, kept)
                              if counts[lang, name][term] and x > y]}
            for part, values in parts.items():
                ranked = sorted(values, key=lambda v: (v[0], v[1].encode()))[:5 if part == "term" else None]
                expected |= {(lang, name, part, item, -value, i) for i, (value, item) in enumerate(ranked, 1)}
    found = divergence.source_divergence(docs, top_terms=5).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_shared_corrections_do_not_depend_on_how_rows_are_cut():
    import numpy as np
    pick = random.Random(2)
    rows = sorted({tuple(sorted({pick.randrange(5): pick.randrange(1, 4) for _ in range(4)}.items())) for _ in range(200)})
    width = max(map(len, rows))

    def corrections(part):
        at, p = (np.array([[x[k] for x in row] + [fill] * (width - len(row)) for row in part], np.int64)
                 for k, fill in ((0, -1), (1, 1)))
        return divergence.shared_corrections(at, p * 1000, np.full(p.shape, 7), np.arange(1, len(part) + 1))

    def f(p, q):
        return (p - q) ** 2 // q

    expected = Counter()
    for weight, row in enumerate(rows, 1):
        for (a, p), (b, q) in itertools.permutations(row, 2):
            expected[a, b] += weight * (f(p * 1000, q * 1000) - f(p * 1000, 7) - f(7, q * 1000))
    assert corrections(rows) == dict(expected)


def test_filter_interaction(spark, docs, rows):
    labels = [(i, i % 2, i % 5 == 0, "own") for i in range(0, 120, 3)] + [(3, 0, 1, "own"), (7, None, None, "own")]
    first, marks, parts = {}, defaultdict(lambda: [0, 0]), defaultdict(list)
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, quality, toxic, _ in labels:
        marks[doc_id] = [marks[doc_id][0] or quality == 1, marks[doc_id][1] or toxic == 1]
    for doc_id, text, lang, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc_id is not None and first[text] < doc_id}
        parts[lang or ""].append(({f for f, failed in fails.items() if failed}, *(marks[doc_id] if doc_id is not None else (0, 0))))
    expected = set()
    for part, members in parts.items():
        removed, steps = Counter(), []
        for order in itertools.permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[0]]
                left = [m for m in left if f not in m[0]]
                removed[f] += len(gone)
                steps.append((f, (part, "".join(order), step, len(left), len(gone), sum(f in m[0] for m in members) - len(gone),
                                  sum(m[0] == {f} for m in members), sum(m[1] for m in gone), sum(m[2] for m in gone))))
        expected |= {(*row, removed[f]) for f, row in steps}
    marked = spark.createDataFrame([(i, q, None if t is None else int(t), x) for i, q, t, x in labels], LABELS)
    found = filter_audit.audit_filters(docs, marked).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


# Invented addresses and numbers; the card numbers are public test numbers.
PERSONAL = [
    "Write to jo.doe+x@mail.example.com_or_a@b.c, not @home or a@b",
    "hosts 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8 and 0001.2.3.4, version 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 378282246310005",
    "+1 (555) 010-0199 and +44 20 7946 0958. +12",
    "", None, "日" * 50 + " é@ü.de x@y.zz", "4111111111111111 4111111111111111", "+1 (555) 010-0199 4111111111111111",
]
BASIC = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def basic_by_pattern(text):
    """The basic kinds by their plain patterns, each match then tested once."""
    def holds(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in match.split(".")),
                "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern) in enumerate(BASIC.items())
             for m in re.finditer(pattern, text) if holds(kind, m.group())]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_basic_personal_data_equals_the_plain_patterns():
    pick = random.Random(5)
    odd = ["".join(pick.choice("0123456789.@+-() ab_1299..") for _ in range(pick.randrange(80))) for _ in range(20_000)]
    for text in [*odd, *(text or "" for text in PERSONAL)]:
        assert [f"{s.kind}:{s.start}:{s.end}" for s in personal_data.basic_spans(text)] == basic_by_pattern(text)


def scored(text):
    return [(s.kind, text[s.start:s.end]) for s in personal_data.find_spans(text) if not s.basic]


def test_checksums_and_context_decide_on_proposals():
    assert scored("4111111111111111 4111111111111111") == [("card", "4111111111111111")] * 2
    assert scored("+1 (555) 010-0199 4111111111111111") == [("phone", "+1 (555) 010-0199"), ("card", "4111111111111111")]
    assert scored("pay DE89 3704 0044 0532 0130 00 AND go") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert scored("pay DE88 3704 0044 0532 0130 00") == []
    assert scored("call me: 555-010-0199") == [("phone", "555-010-0199")] and scored("see 555-010-0199") == []
    assert scored("SSN 123-45-6789") == [("ssn", "123-45-6789")] and scored("row 123-45-6789") == []
    assert scored("SSN 666-45-6789") == []


@pytest.mark.parametrize("piece", ["1", "a.", "1 ", "1.1", "+1", "A", "DE89 ", "(555) ", "@a", "a@b."])
def test_long_texts_take_linear_time(piece):
    personal_data.find_spans(piece * (300_000 // len(piece)))


def test_personal_data_job_and_masking(spark):
    folder = new_work_dir(spark, "personal")
    rows = [(i, text, "own") for i, text in enumerate(PERSONAL)] + [(None, PERSONAL[0], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    docs.write.parquet(f"{folder}/documents.parquet")
    for row in jobs.personal_data_job(spark, folder).collect():
        text = PERSONAL[row.doc_id or 0] or ""
        basic = basic_by_pattern(text)
        assert row.base_sha256 == hashlib.sha256(",".join(basic).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(b.startswith(k) for b in basic) for k in BASIC]
        assert set(basic) <= set(row.spans.split(",")) or not basic
    masked = personal_data.find_personal_data(docs, with_text=True).where("doc_id = 3").first()
    assert masked.text == "[phone] and [phone]. +12"


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], LABELS)
    assert divergence.source_divergence(none).isEmpty()
    assert filter_audit.audit_filters(none, labels).isEmpty()
    assert personal_data.find_personal_data(none).isEmpty()
    one = filter_audit.audit_filters(docs.where(F.col("doc_id") == 301), labels)
    assert one.count() == 600
