"""Cut texts against a plain version with a regular expression. The texts are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from starloom.llm import fill_middle, jobs

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(key, text):
    """n, form, prefix_chars, middle_chars and output."""
    text = text or ""
    units = UNIT.findall(text)
    digest = sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts(rng):
    passage = " ".join("".join(rng.choices("abcdé", k=rng.randint(1, 9))) for _ in range(3000))
    yield from (None, "", " ", "\n\t ", "word", " word", "word ", "a <P> b", "half a mark <P", "S> other half", "\x1c \x85 \xa0", "x" * 40_000)
    for _ in range(300):
        yield "".join(rng.choices(["a", "bc", " ", " ", "\n", "é", "🎉", "<", "P>", "\x0b", "\x00"], k=rng.randint(1, 60)))
    for _ in range(60):
        yield " " * rng.randint(0, 3) + passage[rng.randrange(9000):][:rng.randrange(9000)]


def test_cuts_equal_a_plain_version_and_texts_come_back(spark, monkeypatch):
    rows = list(enumerate(texts(random.Random(4)))) + [(None, "no key at all"), (3, "again 3"), (3, "again 3")]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, form string, n int")
    for width in (fill_middle.CUT_BITS, 3):
        monkeypatch.setattr(fill_middle, "CUT_BITS", width)
        made = fill_middle.fill_in_middle(docs)
        found = made.select("*", fill_middle.restored("output", "form").alias("back")).collect()
        assert [tuple(r)[1:-1] for r in found] == [plain(*r) for r in rows]
        assert [r["back"] for r in found] == [t or "" for _, t in rows]
    assert {r["form"] for r in found} == {"plain", "spm", "psm"}


def test_shared_passages_fall_into_shared_chunks():
    rng = random.Random(5)
    passage = rng.randbytes(60_000)
    cutter, chunks = fill_middle.Cutter(), []
    for start in (b"one beginning ", b"another, longer beginning "):
        data = start + passage
        ends = fill_middle.chunk_ends(fill_middle.np.frombuffer(data, "u1"), fill_middle.np.array([len(data)])).tolist()
        cutter.cuts(data, ends, (1, 2))
        chunks.append({data[a:b] for a, b in zip([0, *ends], ends)})
    assert len(chunks[0] & chunks[1]) > 0.9 * len(chunks[0]) and len(cutter.known) == len(chunks[0] | chunks[1])


def test_an_empty_table(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_a_plain_version(spark, data_root, folder):
    rows = pq.read_table(f"{data_root}/{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    expected = set()
    for row in rows:
        *head, output = plain(row["doc_id"], row["text"])
        expected.add((row["doc_id"], *head, *(sha256(x.encode()).hexdigest() for x in (output, row["text"] or ""))))
    found = jobs.middles_to_fill(spark, f"{data_root}/{folder}").collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected
