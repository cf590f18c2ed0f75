"""Line rules against a brute-force version on rows made up for these tests."""

import random
import re
from collections import Counter, defaultdict

from changetide.llm import line_frequency as lf

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, _row string, n_words string"


def made_up_rows():
    rng = random.Random(5)
    pool = [f"w{i}" for i in range(40)] + ["ÉTÉ", "東京", "a#b", "<p>"]
    menu = "Home |  News | Contact"
    rows = []
    for i in range(80):
        lines = [" ".join(rng.choices(pool, k=rng.randint(0, 12))) for _ in range(rng.randint(1, 8))]
        if i % 3 == 0:
            lines.insert(0, menu if i % 2 else menu.lower())
        if i % 7 == 0:
            lines += [lines[-1]] * 3 + [" \t"]
        rows.append((i, "\n".join(lines), f"h{i % 2}", "own", "own"))
    short = "\n".join([menu, "one two three four five six seven eight"])
    rows += [(100 + i, short + f" {i}", None, None, None) for i in range(6)]
    rows += [(200, None, "h0", "x", "x"), (201, "", "h0", "x", "x"), (None, " \n ", None, "x", "x")]
    rows += [(300, "copied line " * 30, "h1", "x", "x")] * 3  # one row three times
    rows += [(400 + i, "copy of a page\n" + "all of it " * 9, "h1", "x", "x") for i in range(20)]  # copies count once
    return rows


def expected(rows, min_docs, share, left, min_words):
    holders, texts = defaultdict(set), defaultdict(set)

    def key(line):
        return " ".join(WORD.findall(line)).lower()

    for _, text, host, *_ in rows:
        texts[host].add(text or "")
        for line in (text or "").split("\n"):
            if WORD.search(line):
                holders[host, key(line)].add(text)
    out = []
    for doc_id, text, host, *_ in rows:
        text = text or ""
        words, lines = WORD.findall(text), text.split("\n")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        twice = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        full = [line for line in lines if WORD.search(line)]
        gone = [
            i for i, line in enumerate(lines)
            if WORD.search(line) and len(holders[host, key(line)]) > max(min_docs, share * len(texts[host]))
        ]
        n_gone = sum(len(WORD.findall(lines[i])) for i in gone)
        failed = len(words) < min_words or 100 * len(twice) > 30 * len(words)
        kept = not failed and len(words) - n_gone >= left * len(words)
        cleaned = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(twice))
        out.append(((doc_id, *counts, n_gone, tuple(gone), failed, kept), cleaned))
    return out


def test_counts_verdicts_and_cleaned_texts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    limits = {"min_docs": 4, "max_share": 0.1, "min_left": 0.7, "min_words": 10}
    want = expected(rows, 4, 0.1, 0.7, 10)
    got = [
        (*r[:7], tuple(r[7]), *r[8:]) for r in lf.line_report(docs, **limits).collect()
    ]
    assert sorted(got, key=str) == sorted((w for w, _ in want), key=str)
    assert any(w[6] for w, _ in want) and any(not w[-2] and not w[-1] for w, _ in want)

    cleaned = lf.without_frequent_lines(docs, **limits)
    assert cleaned.columns == docs.columns
    kept = [(row[0], text, *row[2:]) for row, (w, text) in zip(rows, want) if w[-1]]
    assert sorted(map(tuple, cleaned.collect()), key=str) == sorted(kept, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert lf.line_report(docs).collect() == []
    assert lf.without_frequent_lines(docs).collect() == []
