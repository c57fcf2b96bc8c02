import hashlib
import re

from ordertide.llm import fill_middle


def rearranged(doc_id, text):
    """One document rearranged in memory."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    digits = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, _, d = (int(digits[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((a % (n + 1), b % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, n, "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
    if d % 100 < 50:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_and_restored_texts(spark, odd_documents):
    # Long lines and long texts are cut into several pieces; marks inside a text leave it plain.
    more = [
        (None, "no id\nat all"), (20, "holds <S> itself\n"), (21, "<\nP>\n<\nM"), (22, "é" * 300_000 + "\n" + "ü" * 9),
        (23, "line\n" * 100_000), (8, "A B"), (8, "another text\nwith the same id"), (24, "\r\n\n a"),
    ]
    docs = odd_documents.union(spark.createDataFrame([(i, t, "x") for i, t in more], odd_documents.schema))
    want = sorted((rearranged(r["doc_id"], r["text"]) for r in docs.collect()), key=str)
    assert sorted((tuple(r) for r in fill_middle.rearranged_documents(docs, 7).collect()), key=str) == want
    texts = {(r["doc_id"], (r["text"] or "")) for r in docs.collect()}
    digests = {(i, hashlib.sha256(t.encode()).hexdigest()) for i, t in texts}
    found = fill_middle.rearranged_digests(docs, 7).collect()
    assert {(r["doc_id"], r["restored_sha256"]) for r in found} == digests
    sha = [(*w[:5], hashlib.sha256(w[5].encode()).hexdigest()) for w in want]
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(sha, key=str)


def test_no_documents(no_documents):
    assert fill_middle.rearranged_digests(no_documents, 7).collect() == []


def test_shares_of_forms(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "'one\ntwo\nthree' as text")
    forms = fill_middle.rearranged_digests(docs, 1, rearranged_percent=50, suffix_first_percent=0).groupBy("form").count()
    counts = {r["form"]: r["count"] for r in forms.collect()}
    assert set(counts) == {"plain", "psm"} and 150 < counts["psm"] < 250
