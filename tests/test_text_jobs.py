"""Raw text loading against a line-by-line Python implementation of the
recovery rules, plus the rankings built on it."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest

from ratewise.plans import text_jobs as TJ
from ratewise.sources import records, tables

CTL = "".join(chr(c) for c in range(0x21))
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def fields_of(text: str) -> list[str]:
    parts = text.split("^")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def recover(lines: list[tuple[str, int, str]], n: int):
    """Line-by-line implementation of the rules: yields (file, line_no, text, status)."""
    out = []
    by_file: dict[str, list] = {}
    for f, no, line in lines:
        by_file.setdefault(f, []).append((no, line))
    for f, rows in by_file.items():
        frag, start = None, None
        for no, line in sorted(rows):
            if line.strip(CTL) == "":
                continue
            k = len(fields_of(line))
            if k >= n:
                if frag is not None:
                    out.append((f, start, frag, "too_few_fields"))
                    frag, start = None, None
                out.append((f, no, line, "record" if k == n else "too_many_fields"))
                continue
            if frag is None:
                frag, start = line, no
            else:
                frag += line
            c = len(fields_of(frag))
            if c == n:
                out.append((f, start, frag, "record"))
                frag, start = None, None
            elif c > n:
                out.append((f, start, frag, "too_many_fields"))
                frag, start = None, None
        if frag is not None:
            out.append((f, start, frag, "too_few_fields"))
    return out


def stars_of(text: str):
    t = text.strip(CTL)
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def expected_reviews(lines):
    accepted, rejected = [], []
    for f, no, text, status in recover(lines, 4):
        if status != "record":
            rejected.append((f, no, text, status))
            continue
        parts = [p.strip(CTL) or None for p in fields_of(text)]
        stars = stars_of(fields_of(text)[3])
        if stars is None:
            rejected.append((f, no, text, "bad_number"))
        else:
            accepted.append((parts[0], parts[1], parts[2], stars, f, no))
    return accepted, rejected


def lines_of(df):
    return [tuple(r) for r in df.select("file", "line_no", "line").collect()]


def _key(t):
    return tuple((x is not None, x) for x in t)


def srt(rows):
    return sorted((tuple(r) for r in rows), key=_key)


def tuples(df):
    return srt(df.collect())


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_review_loader_matches_sequential_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = tables.review_lines(spark, folder)
    accepted, rejected = expected_reviews(lines_of(raw))
    assert tuples(TJ.load_review_text(raw)) == srt(accepted)
    assert tuples(TJ.review_text_rejects(raw)) == srt(rejected)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_business_loader_matches_sequential_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = tables.business_lines(spark, folder)
    units = recover(lines_of(raw), 3)
    acc = srt(tuple([p.strip(CTL) or None for p in fields_of(t)] + [f, no])
              for f, no, t, s in units if s == "record")
    rej = srt((f, no, t, s) for f, no, t, s in units if s != "record")
    assert tuples(TJ.load_business_text(raw)) == acc
    assert tuples(TJ.business_text_rejects(raw)) == rej


def test_small_chunks_give_same_units(spark, sf001):
    # chunk boundaries must not change the result of the prefix scan
    raw = tables.review_lines(spark, sf001)
    whole = tuples(records.recover_units(raw, 4))
    chunked = tuples(records.recover_units(raw, 4, chunk_lines=7))
    assert whole == chunked


def test_damaged_lines_fixture(spark):
    # made-up damaged review lines
    lines = [
        "r1^u1^b1^5.0", "r2^u2", "^b1^4.0", "r3^u3^b2^", "3.0", "r4^u4^b2^2.0^extra",
        "r5^u5^b3^five", "", "r6^u6^b3^", "r7^u7^ b4 ^1.0", "x^y", "\t ", "z^w^v^5.5",
        "a", "b^c^d^e^f", "tail^piece",
    ]
    df = spark.createDataFrame([("f1", i + 1, s) for i, s in enumerate(lines)],
                               "file string, line_no long, line string")
    acc, rej = expected_reviews(lines_of(df))
    got = tuples(TJ.load_review_text(df))
    assert got == srt(acc)
    ids = [r[0] for r in got]
    assert ids == ["r1", "r2", "r3", "r7", "z"]
    assert [r[2] for r in got if r[0] == "r7"] == ["b4"]
    reasons = {(r[1], r[3]) for r in TJ.review_text_rejects(df).collect()}
    assert reasons == {(6, "too_many_fields"), (7, "bad_number"), (9, "too_few_fields"),
                       (11, "too_few_fields"), (14, "too_few_fields"), (15, "too_many_fields"),
                       (16, "too_few_fields")}


def test_every_nonblank_line_in_one_unit(spark, sf001):
    raw = tables.review_lines(spark, sf001)
    units = records.recover_units(raw, 4).toPandas()
    pdf = raw.toPandas()
    nonblank = pdf[pdf.line.str.strip(CTL) != ""]
    assert units.text.str.len().sum() == nonblank.line.str.len().sum()


def test_ids_in_city(spark, sf001):
    raw = tables.business_lines(spark, sf001)
    got = sorted(r.business_id for r in TJ.ids_in_city(raw).collect())
    exp = []
    for _, _, line in lines_of(raw):
        f = fields_of(line)
        if len(f) == 3 and "Palo Alto" in f[1]:
            exp.append(f[0].strip(CTL))
    assert got == sorted(exp) and len(got) > 0


def _floor_top(accepted, k=10):
    pdf = pd.DataFrame(accepted, columns=["review_id", "user_id", "business_id", "stars",
                                          "file", "line_no"])
    pdf = pdf[pdf.business_id.notna()]
    g = pdf.groupby("business_id").stars.agg(
        lambda s: float(int(sum(math.floor(x) for x in s) // len(s))))
    top = sorted(g.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:k]
    return top


def test_top_rated_floor_brute_force(spark, sf001):
    raw = tables.review_lines(spark, sf001)
    acc, _ = expected_reviews(lines_of(raw))
    got = TJ.top_rated_floor(raw).orderBy("rank").collect()
    assert [(r.business_id, r.avg_stars) for r in got] == _floor_top(acc)


def test_top_rated_floor_details_and_ratings_in_city(spark, sf001):
    rl, bl = tables.review_lines(spark, sf001), tables.business_lines(spark, sf001)
    acc, _ = expected_reviews(lines_of(rl))
    units = recover(lines_of(bl), 3)
    last = {}
    for f, no, t, s in sorted(units, key=lambda u: (u[0], u[1])):
        if s == "record":
            p = [x.strip(CTL) or None for x in fields_of(t)]
            if p[0] is not None:
                last[p[0]] = p
    top = _floor_top(acc)
    exp = [(b, last[b][1], last[b][2], v) for b, v in top if b in last]
    got = TJ.top_rated_floor_details(rl, bl).orderBy("rank").collect()
    assert [(r.business_id, r.full_address, r.categories, r.avg_stars) for r in got] == exp

    match = {b for b, p in last.items() if p[1] is not None and "Stanford," in p[1]}
    exp_city = srt((r[1], r[3]) for r in acc if r[2] in match)
    assert tuples(TJ.ratings_in_city(rl, bl)) == exp_city


def test_review_load_audit(spark, odd_dir):
    raw = tables.review_lines(spark, odd_dir)
    lines = lines_of(raw)
    acc, rej = expected_reviews(lines)
    got = {r.file: r for r in TJ.review_load_audit(raw).collect()}
    for f in {x[0] for x in lines}:
        mine = [x for x in lines if x[0] == f]
        r = got[f]
        assert r.n_lines == len(mine)
        assert r.n_blank == sum(1 for x in mine if x[2].strip(CTL) == "")
        assert r.n_records == sum(1 for x in acc if x[4] == f)
        for reason in ("too_many_fields", "too_few_fields", "bad_number"):
            assert getattr(r, "n_" + reason) == sum(1 for x in rej if x[0] == f and x[3] == reason)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_chunked_long_runs_match_sequential_rules(spark, request, which):
    # thresholds of one and three lines send every run through the chunked fold
    folder = request.getfixturevalue(which)
    raw = tables.review_lines(spark, folder)
    expected = srt(recover(lines_of(raw), 4))
    got = tuples(records.recover_units(raw, 4, long_run=1).select("file", "line_no", "text", "status"))
    assert got == expected
    got3 = tuples(records.recover_units(raw, 4, long_run=3).select("file", "line_no", "text", "status"))
    assert got3 == expected


def test_one_very_long_run(spark):
    # made-up damaged export: thousands of record fragments with no line
    # that stands alone, plus separator-only and separator-free pieces
    import random
    rng = random.Random(5)
    pieces = ["r1^u1", "^b1^4.0", "r2^", "u2^b2^", "5.0", "^^", "x", "r3^u3^b3^2.0^", "y^z",
              "a^b^c^^^", "d", "^"]
    lines = [rng.choice(pieces) for _ in range(3000)]
    df = spark.createDataFrame([("long.csv", i + 1, s) for i, s in enumerate(lines)],
                               "file string, line_no long, line string")
    expected = srt(recover(lines_of(df), 4))
    for long_run, chunk_lines in ((50, 1 << 20), (7, 13)):
        got = tuples(records.recover_units(df, 4, chunk_lines=chunk_lines, long_run=long_run)
                     .select("file", "line_no", "text", "status"))
        assert got == expected


def test_gaps_in_line_numbers_are_an_error(spark):
    df = spark.createDataFrame([("f", 1, "a^b^c^1"), ("f", 3, "a^b^c^2")],
                               "file string, line_no long, line string")
    with pytest.raises(ValueError, match="numbered from 1 without gaps"):
        TJ.load_review_text(df)


def test_whole_records_are_not_shuffled(spark, sf001):
    raw = tables.review_lines(spark, sf001)
    short = records.short_lines(raw, 4)
    assert short.count() < raw.count() / 5
    plan = TJ.load_review_text(raw)._jdf.queryExecution().executedPlan().toString()
    whole, _, rest = plan.partition("short-lines")
    assert "review_lines" in whole and "review_lines" not in rest
    first_scan = plan[:plan.index("review_lines")]
    assert "Exchange" not in first_scan


def test_read_export_folder(spark, scratch_dir):
    from pathlib import Path

    from ratewise.sources.export_files import read_export_folder
    # made-up files: odd names, blank lines, kept white space, and one that is read in many blocks
    texts = {"/a b/x+1%.csv": "one^1\n\n  two \r\n", "/n=1/é.txt": "last line without a feed",
             "/big.csv": "".join(f"line {i} {'x' * (i % 50)}\n" for i in range(20_000))}
    for name, text in texts.items():
        file = Path(scratch_dir + name)
        file.parent.mkdir(exist_ok=True)
        file.write_bytes(text.encode())
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20000")
    try:
        lines = read_export_folder(spark, scratch_dir)
        assert lines.where("file = '/big.csv'").count() == 20_000
        got = sorted(tuple(r) for r in lines.collect())
    finally:
        spark.conf.set(setting, before)
    expected = [(name, i + 1, line) for name, text in texts.items()
                for i, line in enumerate(text.removesuffix("\n").split("\n"))]
    assert got == sorted(expected)
