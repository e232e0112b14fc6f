"""Find secrets in texts: known shapes, and strings that look random to character models.

Known shapes are assignments to password-like names, cloud access keys and long hexadecimal runs.
For the rest, Markov models of characters are trained from labelled samples: one of ordinary names,
and one of random strings for each alphabet that keys are written in. A long token is a secret if one of
the random models explains its characters better by a margin. Everything runs as built-in functions
inside Spark's JVM.

Offsets count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.common import along, bind

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
LEAST_VALUE = 6

#: Characters of tokens; the models know the steps between them.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TOKEN = r"(?<![A-Za-z0-9+/_=\uffff-])[A-Za-z0-9+/_=\uffff-]{20,}"
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{2,19}(?![A-Za-z0-9+/_=-])"
#: By how much the log-likelihood of a random model must be larger, on average over a token's steps.
#: It lies between names made of unseen words and random strings of 20 characters.
MARGIN = 0.5

KINDS = ("assign", "access", "hex", "random")
_SPAN = "struct<start: int, order: int, end: int>"
#: No character of any text: stands for those of known shapes while random strings are searched for.
TAKEN = "\uffff"


def _matches(text: Column, pattern: str, order: int, accept=None) -> Column:
    """Spans of the pattern's matches; they lie between the pieces that a split by it leaves."""
    pieces = F.split(text, pattern, -1)
    between = F.arrays_zip(pieces.alias("piece"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    none = F.array().cast(f"array<{_SPAN}>")

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["piece"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end")))
        good = pair["match"].isNotNull() & (accept(pair["match"]) if accept else F.lit(True))
        return end, F.when(good, span).otherwise(none)

    return F.when(F.size(pieces) > 1, along(between, _SPAN, step)).otherwise(none)


def _replace(text: Column, spans: Column, by: Callable[[Column], Column], block: int = 128) -> Column:
    """The text with ``by(part)`` in place of every span; ``spans`` are sorted by start.

    Parts do not overlap: a span that begins inside an earlier one is a part without ``fresh`` for what it
    adds. Finding a place in a text means reading up to it, so the text is first cut into the stretches of
    ``block`` parts each.
    """
    part = "struct<start: int, end: int, fresh: boolean>"

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        new = F.struct(F.greatest(at, span["start"]).alias("start"), span["end"].alias("end"), (span["start"] >= at).alias("fresh"))
        return F.greatest(at, span["end"]), F.when(span["end"] > at, F.array(new)).otherwise(F.array().cast(f"array<{part}>"))

    def fill(stretch: Column) -> Column:
        """One stretch: what stands before each part, and the part's replacement."""
        parts, begin = stretch["parts"], stretch["begin"]
        before = F.concat(F.array(begin), parts["end"])
        cut = F.zip_with(parts, F.slice(before, 1, F.size(parts)), lambda p, at: F.concat(stretch["text"].substr(at - begin + 1, p["start"] - at), by(p)))
        return F.array_join(cut, "")

    def whole(parts: Column) -> Column:
        last = lambda some: F.get(some, F.size(some) - 1)["end"]

        def stretch(k: Column) -> Column:
            mine = F.slice(parts, (k * block + 1).cast("int"), F.lit(block))
            begin = F.coalesce(F.get(parts, (k * block - 1).cast("int"))["end"], F.lit(0))
            return bind(F.struct(mine.alias("parts"), begin.alias("begin"), text.substr(begin + 1, last(mine) - begin).alias("text")), fill)

        stretches = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / block)), stretch)
        return F.concat(F.array_join(stretches, ""), text.substr(last(parts) + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(bind(along(spans, part, step), whole))


def _steps(token: Column) -> Column:
    """For each two neighbours of the token, the number of their step in the alphabet's square."""
    letters = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    inner = F.size(letters) - 1
    return F.zip_with(F.slice(letters, 1, inner), F.slice(letters, 2, inner), lambda a, b: a * len(ALPHABET) + b)


def train_models(samples: DataFrame) -> list[list[float]]:
    """Log-likelihood ratios of every step between two characters, random over ordinary, by alphabet.

    ``samples`` has ``token``, ``is_random`` and ``alphabet``, which tells random strings apart; tokens
    with other characters and those without a label are left out. Each model starts with one count of
    every step. The driver gets one row per step and model.
    """
    import math

    n = len(ALPHABET)
    good = samples.filter(F.col("token").rlike(f"^[{ALPHABET}]{{2,}}$") & F.col("is_random").isNotNull())
    model = F.when(F.col("is_random"), F.coalesce("alphabet", F.lit(""))).alias("model")
    steps = good.select(model, F.explode(_steps(F.col("token"))).alias("step")).groupBy("model", "step").count()
    counts = {None: [1] * (n * n)}
    for row in steps.collect():
        counts.setdefault(row["model"], [1] * (n * n))[row["step"]] += row["count"]
    log = {}
    for name, found in counts.items():
        totals = [sum(found[a * n : (a + 1) * n]) for a in range(n)]
        log[name] = [math.log(count / totals[step // n]) for step, count in enumerate(found)]
    ordinary = log.pop(None)
    return [[a - b for a, b in zip(log[name], ordinary, strict=True)] for name in sorted(log)]


def randomness(token: Column, models: list[list[float]]) -> Column:
    """How much better the best random model explains the token's characters, on average over its steps."""
    steps = _steps(token)
    weights = F.array(*(F.split(F.lit(",".join(f"{w:.4f}" for w in model)), ",").cast("array<double>") for model in models))
    add = lambda totals, step: F.zip_with(totals, weights, lambda total, model: total + F.get(model, step))
    totals = F.aggregate(steps, F.array_repeat(F.lit(0.0), len(models)), add)
    return F.try_divide(F.array_max(totals), F.size(steps))


def scan_secrets(docs: DataFrame, models: list[list[float]] | None, text_col: str = "text", margin: float = MARGIN) -> DataFrame:
    """(row, spans) per document: the input row as a struct, and spans (start, end, kind) by start.

    Spans of one kind never overlap. Random tokens that touch a known shape are left to it. A null
    text is empty. Without ``models`` only known shapes are found.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    shapes = [
        _matches(F.col("text"), ASSIGN, 0, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= LEAST_VALUE),
        _matches(F.col("text"), ACCESS, 1),
        _matches(F.col("text"), HEX, 2),
    ]
    known = docs.select(F.struct("*").alias("row"), text.alias("text")).withColumn("known", F.array_sort(F.concat(*shapes)))
    if models is None:
        spans = F.col("known")
    else:
        free = _replace(F.col("text"), F.col("known"), lambda part: F.repeat(F.lit(TAKEN), part["end"] - part["start"]))
        known = known.withColumn("free", free)
        tokens = _matches(F.col("free"), TOKEN, 3, lambda m: ~F.contains(m, F.lit(TAKEN)) & (randomness(m, models) > margin))
        spans = F.concat("known", tokens)
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(F.array_sort(spans), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["order"]).alias("kind")))
    return known.select("row", named.alias("spans"))


def redact_secrets(docs: DataFrame, models: list[list[float]] | None, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; all columns keep their names.

    Spans that overlap are replaced once. Null texts stay null.
    """
    text = F.col(f"row.`{text_col}`").cast("string")
    clean = _replace(text, F.col("spans"), lambda part: F.when(part["fresh"], F.lit(mark)).otherwise(F.lit("")))
    found = scan_secrets(docs, models, text_col)
    return found.select(*((clean if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def _random_strings(spark: SparkSession, count: int) -> DataFrame:
    """(token, alphabet): hashes of numbers in base 64, and what is left of them in smaller alphabets."""
    base64 = F.translate(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 512))), "=\r\n", "")
    strings = [F.struct(base64.alias("token"), F.lit("base64").alias("alphabet"))]
    strings.append(F.struct(F.translate(base64, "+/", "-_").alias("token"), F.lit("base64url").alias("alphabet")))
    for letters in ("A-Z0-9", "a-z0-9", "A-F0-9", "a-f0-9"):
        strings.append(F.struct(F.regexp_replace(base64, f"[^{letters}]", "").alias("token"), F.lit(letters).alias("alphabet")))
    return spark.range(count).select(F.inline(F.array(*strings)))


def _names(word: Column) -> Column:
    """Names as programs and files have them, made of one word: joined, in capitals, numbered, and runs of one character."""
    pick = lambda seed, *choices: F.get(F.array(*map(F.lit, choices)), F.pmod(F.xxhash64(word, F.lit(seed)), F.lit(len(choices))).cast("int"))
    number = F.pmod(F.xxhash64(word, F.lit(0)), F.lit(10_000)).cast("string")
    joint = lambda seed: pick(seed, "_", "-", "/", "=")
    return F.array(
        F.concat(word, pick(1, "", "", "_", "-", "/", "="), F.initcap(word)),
        F.concat(F.upper(word), joint(2), F.upper(word), pick(3, "", "_", "-"), number, joint(4), word),
        F.concat(F.repeat(F.left(word, F.lit(1)), F.lit(4)), F.repeat(joint(5), F.lit(4))),
        F.repeat(F.upper(F.left(word, F.lit(1))), F.lit(4)),
    )


def labelled_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_documents: int = 2_000) -> DataFrame:
    """(token, is_random, alphabet): labelled samples for the models, from at most ``max_documents`` documents.

    Ordinary names are made of the words in the documents whose ids have the smallest hashes. Known
    shapes of secrets are taken out first, and tokens long enough to be judged are not learned from.
    """
    ids = docs.select(F.col(id_col).alias("sample_id")).filter("sample_id is not null").distinct()
    chosen = ids.orderBy(F.xxhash64("sample_id"), "sample_id").limit(max_documents)
    sampled = docs.select(F.col(id_col).alias("sample_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "sample_id", "left_semi")
    text = F.regexp_replace("text", f"{ASSIGN}|{ACCESS}|{HEX}", " ")
    words = sampled.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word")).distinct()
    names = words.select(F.explode(_names(F.col("word"))).alias("token"))
    random = _random_strings(docs.sparkSession, 2_000)
    ordinary = names.select("token", F.lit(False).alias("is_random"), F.lit(None).cast("string").alias("alphabet"))
    return ordinary.unionByName(random.select("token", F.lit(True).alias("is_random"), "alphabet"))
