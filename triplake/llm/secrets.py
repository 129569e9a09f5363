"""Secret scan: candidate strings, judged by a random forest that removes false positives.

Candidates are runs of at least twelve key-like characters that hold a digit or begin
like an issued key, and whatever value follows a credential word and ``=`` or ``:``.
Most are no secrets but checksums, identifiers, dates, file names or plain
words.  The forest tells them apart by length, changes between character classes,
how much of the string common words cover, the document's path, and the words next
to it.  Everything is column functions and Spark ML; no text passes through Python.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.columns import spare_name
from triplake.llm.stored import stored, stored_model

RUN = r"[A-Za-z0-9+/_-]{12,}={0,2}"
#: Prefixes that issuers give their keys.
ISSUED_PREFIX = "AKIA|ASIA|ghp_|gho_|ghs_|github_pat_|glpat-|xox[abp]-|sk_live_|sk-|AIza|ya29"
#: A credential word with the rest of its name, the sign after it and an opening quote.
LABEL = (
    r"(?i:secret(?!ar)|token|passw|passphrase|pwd|api[_-]?key|access[_-]?key|private|credential|auth(?!or(?!iz))|bearer)"
    r"[\w-]{0,64}[\"']?\s*(?::=|=>|[=:])\s*(?i:(?:bearer|basic)\s+)?[\"']?"
)
#: A value up to its closing quote or, without quotes, up to a space and the punctuation before it.
VALUE = r"(?:(?<=\")[^\"\r\n]+(?=\")|(?<=')[^'\r\n]+(?=')|[^\s\"']\S*(?<![.,;)\]}>\"']))"
#: Holds for every text with a candidate: of a run's other eleven characters six stand on one side of the digit.
MAY_HOLD = f"[A-Za-z0-9+/_-]{{6}}[0-9]|[0-9][A-Za-z0-9+/_-]{{6}}|{ISSUED_PREFIX}|{LABEL}{VALUE}"
#: Marks where a value begins; private characters, so that texts rarely hold them.
_BEGIN, _OTHER = "\ue000", "\ue001"

#: Words of ordinary identifiers, file names and placeholders.
COMMON_WORDS = [
    "access", "account", "backup", "build", "change", "client", "config", "data", "date", "default", "dummy", "example", "file", "final",
    "image", "index", "issue", "large", "linux", "local", "model", "module", "number", "order", "page", "part", "placeholder", "public",
    "release", "report", "sample", "server", "small", "system", "table", "test", "thumb", "update", "user", "version", "video", "your",
]
#: Values that stand where a credential would, and say something about it.
STAND_IN = (
    "a|an|and|any|are|as|basic|bool|boolean|changed|disabled|empty|enabled|expired|false|field|for|forgotten|hidden|how|if|in|incorrect|int|invalid|is|it|"
    "missing|must|never|new|nil|no|none|not|null|of|optional|password|redacted|required|reset|secret|see|str|string|text|that|the|this|to|token|true|"
    "undefined|unknown|we|what|when|with|wrong|yes|you|x+|[*.•]+|[0-9]{1,5}|[$%]?[{(<\\[].*|[$%][A-Za-z_]+%?|(os|process|self|config|settings|env)[.].*"
)
#: Words that announce a credential, and words that announce an identifier or checksum.
SECRET_CONTEXT = "secret|token|passw|pwd|api_?-?key|access_?-?key|private|credential|auth|bearer"
HARMLESS_CONTEXT = "sha-?[0-9]|md5|checksum|digest|hash|commit|revision|uuid|guid|etag|isbn|version|order|tracking|invoice|example"

FEATURES = [
    "length", "transitions", "digits", "capitals", "hexadecimal", "distinct", "dictionary", "separators",
    "issued_prefix", "uuid", "secret_words", "harmless_words", "path_of_examples", "symbols", "vowels", "stand_in",
]


def candidates(words: Column) -> Column:
    """Every candidate among a text's words with its position, what leads up to it and the next word."""

    def context(word: Column, i: Column) -> Column:
        before = F.concat_ws(" ", F.get(words, i - 2), F.get(words, i - 1))
        return F.transform(
            F.filter(F.regexp_extract_all(word, F.lit(RUN), F.lit(0)), lambda run: run.rlike(f"[0-9]|^({ISSUED_PREFIX})")),
            lambda c: F.struct(
                i.alias("position"),
                c.alias("secret"),
                F.concat_ws(" ", before, F.split_part(word, c, F.lit(1))).alias("before"),
                F.coalesce(F.get(words, i + 1), F.lit("")).alias("after"),
            ),
        )

    return F.flatten(F.filter(F.transform(words, lambda w, i: F.when(F.length(w) >= 12, context(w, i))), lambda found: found.isNotNull()))


def marked_words(text: Column) -> Column:
    """The text's words with a mark before every value that follows a credential word; null without such values."""
    marked = F.regexp_replace(F.translate(text, _BEGIN, _OTHER), f"({LABEL})({VALUE})", f"$1{_BEGIN}$2")
    return F.when(text.rlike(LABEL + VALUE), F.split(marked, r"\s+"))


def labelled_values(text: Column, marked: Column) -> Column:
    """Every value that follows a credential word, in the form of ``candidates``; ``marked`` are the text's marked words."""
    text = F.translate(text, _BEGIN, _OTHER)
    plain = lambda i: F.translate(F.get(marked, i), _BEGIN, "")
    # The n-th mark belongs to the n-th value; a word may hold several.
    begins = F.flatten(F.transform(marked, lambda w, i: F.transform(F.slice(F.split(w, _BEGIN), 2, F.length(w) + 1), lambda _: F.struct(i.alias("i"), F.split_part(w, F.lit(_BEGIN), F.lit(1)).alias("lead")))))
    return F.zip_with(
        begins,
        F.regexp_extract_all(text, F.lit(f"({LABEL})({VALUE})"), F.lit(2)),
        lambda at, value: F.struct(
            at["i"].alias("position"),
            value.alias("secret"),
            F.concat_ws(" ", plain(at["i"] - 2), plain(at["i"] - 1), at["lead"]).alias("before"),
            F.coalesce(plain(at["i"] + F.size(F.split(value, r"\s+"))), F.lit("")).alias("after"),
        ),
    )


def _share(text: Column, pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


def with_features(found: DataFrame) -> DataFrame:
    """Add the forest's features to rows with ``secret``, ``before``, ``after`` and ``path``."""
    secret, near = F.col("secret"), F.lower(F.concat_ws(" ", "before", "after"))
    classes = secret
    for pattern, mark in (("[0-9]", "0"), ("[a-z]", "a"), ("[A-Z]", "A"), ("[^0aA]", "-")):
        classes = F.regexp_replace(classes, pattern, mark)
    changes = F.length(F.regexp_replace(classes, r"(.)\1+", "$1")) - 1
    return found.withColumns({
        "length": F.length(secret).cast("double"),
        "transitions": changes / F.length(secret),
        "digits": _share(secret, "[0-9]"),
        "capitals": _share(secret, "[A-Z]"),
        "hexadecimal": _share(secret, "[0-9a-f]"),
        "distinct": F.size(F.array_distinct(F.split(secret, ""))) / F.length(secret),
        "dictionary": _share(F.lower(secret), "|".join(COMMON_WORDS)),
        "separators": _share(secret, "[/_-]"),
        "issued_prefix": secret.rlike(f"^({ISSUED_PREFIX})").cast("double"),
        "uuid": secret.rlike("^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$").cast("double"),
        "secret_words": near.rlike(SECRET_CONTEXT).cast("double"),
        "harmless_words": near.rlike(HARMLESS_CONTEXT).cast("double"),
        "path_of_examples": F.coalesce(F.lower("path").rlike("test|example|sample|fixture|docs"), F.lit(False)).cast("double"),
        "symbols": _share(secret, "[^A-Za-z0-9+/_=-]"),
        "vowels": _share(F.lower(secret), "[aeiou]"),
        "stand_in": F.lower(secret).rlike(f"^({STAND_IN})$").cast("double"),
    })


def findings(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate: the id column, ``path``, ``position`` (word number from 0), ``secret``, ``before`` and ``after``.

    A key-like run inside a longer labelled value is a candidate of its own.
    """
    text = F.col(text_col).cast("string")
    rows = documents.select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"), text.alias("text"), F.split(text, r"\s+").alias("words"))
    runs = candidates(F.col("words"))
    rows = rows.withColumn("marked", marked_words(F.col("text")))
    values = F.when(F.col("marked").isNotNull(), labelled_values(F.col("text"), F.col("marked")))
    known = F.transform("runs", lambda c: F.struct(c["position"], c["secret"]))
    more = F.filter("values", lambda v: ~F.array_contains(known, F.struct(v["position"], v["secret"])))
    rows = rows.select("id", "path", runs.alias("runs"), values.alias("values"))
    found = F.when(F.col("values").isNull(), F.col("runs")).otherwise(F.concat("runs", more))
    return rows.select("id", "path", F.explode(found).alias("found")).select(F.col("id").alias(id_col), "path", "found.*")


def starter_findings(spark: SparkSession, n: int = 6000) -> DataFrame:
    """Labelled findings to start from: generated keys of common kinds, and look-alikes.

    Texts are made up from hashes of the row number, the same on every run.
    ``label`` is 1 for a secret.
    """
    draw = lambda salt, size: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(size)).cast("int")
    hexes = F.sha2(F.concat(F.lit("h"), F.col("id").cast("string")), 256)
    letters = F.regexp_replace(F.base64(F.encode(F.sha2(F.concat(F.lit("b"), F.col("id").cast("string")), 512), "UTF-8")), "=", "")
    mixed = F.regexp_replace(F.concat(*(F.base64(F.unhex(F.sha2(F.concat(F.lit(s), F.col("id").cast("string")), 256))) for s in "xyz")), "[+/=]", "")
    upper = F.regexp_replace(F.upper(mixed), "[0189]", "")
    uuid = F.regexp_replace(F.substring(hexes, 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    number = lambda salt, size: F.lpad(draw(salt, 10**size).cast("string"), size, "0")
    cut = lambda text, salt, sizes: F.substring(text, F.lit(1), F.element_at(F.array(*map(F.lit, sizes)), draw(salt, len(sizes)) + 1))
    name = F.element_at(F.array(*map(F.lit, COMMON_WORDS)), draw("name", len(COMMON_WORDS)) + 1)
    other = F.element_at(F.array(*map(F.lit, COMMON_WORDS)), draw("other", len(COMMON_WORDS)) + 1)
    secrets = [
        F.concat(F.lit('token = "'), cut(hexes, "c", [32, 40, 64]), F.lit('"')),
        F.concat(F.lit("password="), cut(hexes, "c", [12, 16, 18, 24])),
        F.concat(F.lit("password: "), cut(mixed, "c", [12, 14, 20])),
        F.concat(F.lit("AKIA"), F.substring(upper, 1, 16)),
        F.concat(F.lit("AKIA"), F.substring(upper, 1, 16)),
        F.concat(F.lit("ghp_"), F.substring(mixed, 1, 36)),
        F.concat(F.lit("api_key="), cut(mixed, "c", [24, 32, 40])),
        F.concat(F.lit("secret "), cut(mixed, "c", [32, 40])),
        F.concat(F.lit("Authorization: Bearer "), cut(letters, "c", [40, 60, 90])),
    ]
    word = F.element_at(F.array(*map(F.lit, ["Winter", "dragon", "Monkey", "hunter", "Lisboa", "sunshine", "Falcon", "pepper", "Arsenal", "qwerty", "Marie", "coffee"])), draw("word", 12) + 1)
    sign = lambda salt: F.substring(F.lit("!@#$%&*?^~"), draw(salt, 10) + 1, F.lit(1))
    label = F.element_at(F.array(*map(F.lit, ["password=", "password: ", "DB_PASSWORD=", "token=", "secret: ", "pwd=", "auth_token = "])), draw("label", 7) + 1)
    only_letters = F.regexp_replace(mixed, "[0-9]", "")
    secrets += [
        F.concat(label, word, number("y", 4)),
        F.concat(label, word, sign("1"), number("y", 2)),
        F.concat(label, F.substring(mixed, 1, 3), sign("1"), F.substring(mixed, 4, 4), sign("2"), F.substring(mixed, 8, 3)),
        F.concat(label, F.lit("P"), sign("1"), F.lit("ss"), sign("2"), number("y", 4), sign("3"), F.substring(mixed, 1, 1)),
        F.concat(label, cut(only_letters, "c", [8, 12, 16, 24])),
        F.concat(label, F.lower(cut(only_letters, "c", [10, 16, 24]))),
        F.concat(label, cut(mixed, "c", [6, 8, 10])),
    ]
    said = ["required", "string", "none", "null", "the", "true", "invalid", "****", "${PASSWORD}", "<password>", "os.environ", "512", "reset", "{{ token }}"]
    prose = ["practice", "Nobody", "patience", "everyone", "people", "simple", "because", "London", "research", "members", "another", "company"]
    harmless = [
        F.concat(F.lit("commit "), F.substring(hexes, 1, 40)),
        F.concat(F.lit("sha256: "), hexes),
        F.concat(F.lit("md5 checksum "), F.substring(hexes, 1, 32)),
        F.concat(F.lit("id="), uuid),
        F.concat(name, F.lit(" "), uuid),
        F.concat(name, F.lit("_"), other, F.lit("_"), number("d", 4), F.lit(".png")),
        F.concat(F.lit("/"), name, F.lit("/"), other, F.lit("/"), number("d", 6), F.lit(".html")),
        F.concat(F.lit("2024-0"), draw("m", 9) + 1, F.lit("-1"), draw("t", 10), F.lit("_"), number("d", 6)),
        F.concat(F.lit("password="), name, other, number("d", 3)),
        F.concat(F.lit("order "), number("d", 8), number("e", 6)),
        F.concat(F.lit("+1-"), number("a", 3), F.lit("-555-"), number("d", 4)),
        F.concat(name, F.lit("-"), draw("v", 9), F.lit("-"), other, F.lit("-x86_64")),
        F.concat(F.lit("token = your-"), name, F.lit("-here-"), number("d", 3)),
        F.concat(label, F.element_at(F.array(*map(F.lit, said)), draw("said", len(said)) + 1)),
        F.concat(label, F.element_at(F.array(*map(F.lit, said)), draw("said", len(said)) + 1)),
        F.concat(label, F.element_at(F.array(*map(F.lit, prose)), draw("prose", len(prose)) + 1)),
        F.concat(label, name),
        F.concat(F.repeat(F.substring(F.lit("x0a-_=FAb1"), draw("fill", 10) + 1, F.lit(1)), F.lit(12) + draw("times", 90)), draw("v", 9)),
        F.concat(F.repeat(F.substring(F.lit("x0a-_=FAb1"), draw("fill", 10) + 1, F.lit(1)), F.lit(12) + draw("times", 9000)), draw("v", 9)),
    ]
    is_secret = F.col("id") % 2 == 0
    pick = lambda options, salt: F.element_at(F.array(*options), draw(salt, len(options)) + 1)
    text = F.concat(pick([F.lit(w) for w in ("the", "see", "and so", "with")], "p"), F.lit(" "), F.when(is_secret, pick(secrets, "s")).otherwise(pick(harmless, "h")), F.lit(" end"))
    # Look-alikes stand more often among tests, examples and documentation.
    of_examples = draw("place", 10) < F.when(is_secret, 2).otherwise(5)
    path = F.when(of_examples, pick([F.lit(p) for p in ("tests/test_client.py", "examples/start.sh", "docs/setup.md")], "f")).when(draw("known", 2) == 0, "src/client.py")
    rows = spark.range(n).select(F.col("id"), text.alias("text"), path.alias("path"), is_secret.cast("double").alias("label"))
    return findings(rows, "id", "text", "path").join(rows.select("id", "label"), "id")


def train(labelled: DataFrame, trees: int = 30, depth: int = 8) -> PipelineModel:
    """Fit the forest on findings with a ``label`` of 1 (secret) or 0."""
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=7)
    fitted = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(with_features(labelled))
    return stored_model(labelled.sparkSession, fitted, "secret-forest")


def judged(found: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the forest's probability that a finding is a secret."""
    scored = model.transform(with_features(found))
    return scored.select(*found.columns, vector_to_array("probability")[1].alias("score"))


def redact(documents: DataFrame, model: PipelineModel, text_col: str = "text", path_col: str = "source", threshold: float = 0.5, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text_col`` by ``mark``; all rows and columns stay.

    Only documents with candidates are written out and joined with their
    secrets; the others pass straight through.  A null text stays null.
    """
    text = F.col(text_col).cast("string")
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    may_hold = F.coalesce(text.rlike(MAY_HOLD), F.lit(False))
    suspects = stored(documents.where(may_hold).select(F.monotonically_increasing_id().alias("number"), row), "secret-suspects")
    found = findings(suspects.select("number", F.col(f"row.`{text_col}`").alias("text"), F.col(f"row.`{path_col}`").alias("path")), "number", "text", "path")
    secrets = judged(found, model).where(F.col("score") >= threshold).groupBy("number").agg(F.collect_set("secret").alias("secrets"))
    # Short values and plain words may also stand in the text as such, so they go only where a label precedes them.
    everywhere = lambda s: (F.length(s) >= 8) & s.rlike("[0-9]") | (F.length(s) >= 20)
    behind_label = lambda s: F.concat(F.lit(f"({LABEL})\\Q"), F.replace(s, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    without = lambda t, s: F.when(everywhere(s), F.replace(t, s, F.lit(mark))).otherwise(F.regexp_replace(t, behind_label(s), F.concat(F.lit("$1"), F.lit(re.sub(r"([\\$])", r"\\\1", mark)))))
    # Longer secrets go first, in case one holds another.
    longest_first = F.array_sort("secrets", lambda a, b: F.length(b) - F.length(a))
    clean = F.aggregate(F.coalesce(longest_first, F.array().cast("array<string>")), F.col(f"row.`{text_col}`").cast("string"), without)
    cleaned = spare_name(documents, "cleaned")
    changed = suspects.join(secrets, "number", "left").select("row.*", clean.alias(cleaned))
    changed = changed.select(*(F.col(cleaned).alias(c) if c == text_col else F.col(f"`{c}`") for c in documents.columns))
    return documents.where(~may_hold).unionByName(changed)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: where they stand, a digest instead of the secret, and the forest's score."""
    found = judged(findings(spark.read.parquet(f"{folder}/documents.parquet")), train(starter_findings(spark)))
    return found.where("score >= 0.5").select("doc_id", "position", F.length("secret").alias("length"), F.sha2("secret", 256).alias("secret_sha256"), "score")
