import random
import re
import time
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import functions as F

from headway.llm import reports
from headway.llm.secret_scan import labelled_tokens, randomness, redact_secrets, scan_secrets, train_models
from tests.llm.helpers import same_rows, sha256

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def shapes(text):
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def expected(doc_id, text):
    found = shapes(text)
    count = [sum(kind == s[0] for s in found) for kind in ("assign", "access", "hex")]
    return (doc_id, *count, sha256(",".join(f"{k}:{a}:{b}" for k, a, b in found)))


def test_known_shapes_equal_a_plain_search(spark, folder, documents):
    found = reports.secret_spans(spark, folder)
    same_rows(found.drop("spans"), [expected(i, text) for i, text in documents])


def test_shapes_in_odd_places(spark):
    # All of these credentials are made up.
    texts = ["secret=token: abcdefgh", "😀 password = 'hunter22' 😀", "AKIA" + "A" * 16, "x" + "0f" * 12, "token=ab", "api_key:abcdef\nAPIKEY=abcdef", "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = scan_secrets(docs, None).select("row.doc_id", "spans").collect()
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in spans}
    assert got == {i: shapes(t or "") for i, t in enumerate(texts)}
    assert scan_secrets(docs.limit(0), None).count() == 0


def test_models_tell_random_strings_from_identifiers(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    samples = labelled_tokens(docs).filter("length(token) >= 8").withColumn("token", F.expr("left(token, 24)")).persist()
    held_out = F.pmod(F.xxhash64("token"), F.lit(4)) == 0
    models = train_models(samples.filter(~held_out))
    judged = samples.filter(held_out).select("is_random", (randomness(F.col("token"), models) > 0).alias("found"))
    right = judged.filter("is_random = found").count() / judged.count()
    assert right > 0.97


def test_random_strings_of_every_alphabet_are_found(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    models = train_models(labelled_tokens(docs))
    draw = random.Random(7)
    alphabets = {
        "base64": ascii_letters + digits + "+/", "base64url": ascii_letters + digits + "-_", "letters and digits": ascii_letters + digits,
        "capitals and digits": ascii_uppercase + digits, "base32": ascii_uppercase + "234567", "small letters and digits": ascii_lowercase + digits,
        "hexadecimal in capitals": digits + "ABCDEF",
    }
    # The credentials are made up: random characters.
    rows = [(f"{name}, {size}", f"the key {''.join(draw.choices(letters, k=size))} is new") for name, letters in alphabets.items() for size in (20, 32) for _ in range(200)]
    words = sorted({w for row in docs.collect() for w in re.findall(r"\b[a-z]{4,9}\b", row.text or "")})
    for join in ("_".join, "-".join, "/".join, lambda w: "_".join(w).upper(), lambda w: "".join(map(str.capitalize, w))):
        rows += [("names", f"the name {join(draw.choices(words, k=5))} is new") for _ in range(200)]
    rows += [("names", f"{c * 40} and {c * 20}") for c in "-=_/+xX0A"]
    found = scan_secrets(spark.createDataFrame(rows, "sort string, text string"), models)
    share = {r.sort: r.share for r in found.groupBy("row.sort").agg(F.avg((F.size("spans") > 0).cast("int")).alias("share")).collect()}
    assert share.pop("names") < 0.01
    assert len(share) == 14 and min(share.values()) > 0.95, share


def test_very_many_secrets_in_one_text(spark, folder):
    # Made-up credentials: known shapes, random strings between them, and shapes inside each other.
    draw = random.Random(1)
    strings = ["".join(draw.choices(ascii_letters + digits, k=40)) for _ in range(16_000)]
    text = "é".join(f" token={s[:12]} and {s} or secret={'0f' * 12}" for s in strings)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    models = train_models(labelled_tokens(docs))
    long = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    (found,) = scan_secrets(long, models).select("spans").collect()
    (clean,) = redact_secrets(long, models).collect()
    assert time.monotonic() - start < 60
    spans = [(s.kind, s.start, s.end) for s in found.spans]
    assert [s for s in spans if s[0] != "random"] == shapes(text)
    rest = [text[a:b] for kind, a, b in spans if kind == "random"]
    assert len(rest) > 15_800 and set(rest) <= set(strings)
    missed = set(strings) - set(rest)
    assert clean.text == "é".join(f" [SECRET] and {s if s in missed else '[SECRET]'} or [SECRET]" for s in strings)


def test_redaction_replaces_secrets_only(spark):
    # Made-up credentials again; the second text has two shapes that overlap.
    texts = [("a token=abcdef, b", "a [SECRET], b"), ("secret=" + "0f" * 12 + " end", "[SECRET] end"), ("plain", "plain"), (None, None), ("", "")]
    docs = spark.createDataFrame([(t, i, "x") for i, (t, _) in enumerate(texts)], "text string, doc_id long, spans string")
    same_rows(redact_secrets(docs, None), [(t, i, "x") for i, (_, t) in enumerate(texts)])
