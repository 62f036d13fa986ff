"""Secret scans: candidate tokens found by pattern, false positives removed by a random forest.

A candidate is a private key block, a password within a url, a value assigned to a word like "password", or a run of
letters, digits and a few signs that is long enough and holds a digit or many capitals.  The forest sees its length, how its characters change between kinds, how much of it dictionary words cover, whether it stands in a path,
and the words around it.  It learns from findings that are labelled: by people, or by ``certain_label``, which decides
only the cases that a format or a neighbouring word leaves beyond doubt.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeline.sources.staging import staged

PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[\w+/=\s:,.-]*?-----END [A-Z ]{0,30}PRIVATE KEY-----"
# What stands before a password in a url and before an assigned value; both belong to the match and not to the token.
URL_USER = r"://[^\s:/@]{1,64}:"
ASSIGNED_NAME = r"""(?i:passw(?:or)?d|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential)["']?\s{0,3}[:=]\s{0,3}["']?"""
TOKEN = (
    rf"""{PRIVATE_KEY}|{URL_USER}[^\s/@]{{6,}}+@|{ASSIGNED_NAME}(?=[^\s"'<>,;\d]*+\d)[^\s"'<>,;]{{8,}}+"""
    r"|(?<![\w+/.@-])(?=[A-Za-z_+/.@-]*+\d|[A-Z]{16})[\w+/.@-]{12,}+={0,2}"
)
AROUND = 40
# Formats that only credentials have.
KEY_FORMATS = r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_\w{36}|^xox[abprs]-[\w-]{10,}|^eyJ[\w-]{10,}\.[\w.-]+$|^AIza[\w-]{35}$|^sk_live_\w{16,}"
SECRET_WORDS = r"(?i)(password|passwd|passphrase|pwd|secret|token|api_?key|access_?key|private_?key|auth|bearer|credential)"
HARMLESS_WORDS = (
    r"(?i)(?<![a-z])(example|sample|dummy|placeholder|changeme|commit|revision|checksum|sha1|sha256|md5|isbn|version|order|invoice)s?(?![a-z])"
)
DICTIONARY = (
    r"(?:about|account|admin|and|api|com|content|data|de|default|doc|download|en|example|file|for|from|home|html|http|image|index|info|"
    r"lib|license|mail|main|name|net|news|org|page|public|report|sample|search|static|system|test|text|the|this|user|version|with|www|your)"
)
FEATURES = [
    "length", "transitions", "digit_share", "distinct_share", "covered_share", "in_path", "has_at", "only_numbers", "hexadecimal",
    "key_format", "assigned", "secret_word", "harmless_word",
]
_UPPER, _LOWER, _DIGIT = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, row, place, token, before, after`` of every place of every candidate, with the characters around it.

    ``row`` tells rows with equal keys apart; store the result before reading it more than once.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # The text is a gap, a match, a gap and so on; four matches and their gaps are always longer than AROUND.
    cut = docs.select(
        F.col(key), F.monotonically_increasing_id().alias("row"),
        F.regexp_extract_all(whole, F.lit(TOKEN), F.lit(0)).alias("matches"), F.split(whole, TOKEN, -1).alias("gaps"),
    ).where(F.size("matches") > 0)

    def near(i: Column, steps: range) -> list[Column]:
        parts = [(F.get("gaps", i + n), F.get("matches", i + n)) for n in steps]
        return [F.coalesce(x, F.lit("")) for pair in parts for x in pair]

    def placed(match: Column, i: Column) -> Column:
        lead = F.regexp_extract(match, f"^(?:{URL_USER}|{ASSIGNED_NAME})", 0)
        value = F.substring(match, F.length(lead) + 1, F.length(match))
        token = F.when(match.startswith("-----"), match).otherwise(F.rtrim(value, F.lit(".@/+-")))
        return F.struct(
            i.alias("place"), token.alias("token"), F.right(F.concat(*near(i, range(-4, 0)), F.get("gaps", i), lead), F.lit(AROUND)).alias("before"),
            F.left(F.concat(F.substring(value, F.length(token) + 1, F.length(value)), *near(i + 1, range(4))), F.lit(AROUND)).alias("after"),
            (lead != "").alias("led"),
        )

    found = cut.select(key, "row", F.explode(F.transform("matches", placed)).alias("found")).select(key, "row", "found.*")
    return found.where((F.length("token") >= 12) | F.col("led") & (F.length("token") >= 6)).drop("led")


def described(found: DataFrame) -> DataFrame:
    """Add the numeric ``FEATURES`` of candidates."""
    token = F.col("token")
    length = F.length(token)
    kinds = F.translate(token, _UPPER + _LOWER + _DIGIT, "A" * 26 + "a" * 26 + "0" * 10)
    changes = F.regexp_count(kinds, F.lit("a(?=[A0])|A(?=[a0])|0(?=[aA])"))
    beside = F.concat("before", F.lit(" "), "after")
    columns = {
        "length": length,
        "transitions": changes / length,
        "digit_share": F.regexp_count(token, F.lit(r"\d")) / length,
        "distinct_share": F.size(F.array_distinct(F.split(token, ""))) / length,
        "covered_share": 1 - F.length(F.regexp_replace(F.lower(token), DICTIONARY, "")) / length,
        "in_path": (token.contains("/") & ~token.endswith("=")) | F.col("before").rlike(r"(://|www\.)\S*$"),
        "has_at": token.contains("@") | token.rlike(r"\.[a-z]{2,4}$"),
        "only_numbers": token.rlike(r"^[\d.+/-]+$"),
        "hexadecimal": token.rlike(r"^(?=.*[a-f])(?=.*\d)[0-9a-f]{16,}$"),
        "key_format": token.rlike(KEY_FORMATS) | token.startswith("-----") | F.col("before").rlike(URL_USER + "$") & F.col("after").startswith("@"),
        "assigned": F.col("before").rlike(r"""[:=]\s*["']?$"""),
        "secret_word": F.col("before").rlike(SECRET_WORDS + r"""["']?\s*(?:[:=]|is)?\s*["']?$"""),
        "harmless_word": beside.rlike(HARMLESS_WORDS),
    }
    return found.select("*", *[columns[x].cast("double").alias(x) for x in FEATURES])


def certain_label() -> Column:
    """1 for credentials beyond doubt, 0 for tokens that are surely none, null for all others.

    What is assigned to a secret word is never surely harmless: keys may hold slashes and at signs, and stand in urls.
    """
    named, formatted = (F.col("secret_word") == 1) & (F.col("assigned") == 1), F.col("key_format") == 1
    plain = (F.col("only_numbers") == 1) | (F.col("covered_share") > 0.5) | F.col("token").rlike(r"\.[a-z]{2,4}$")
    harmless = plain | (F.col("has_at") == 1) | (F.col("in_path") == 1) | (F.col("harmless_word") == 1)
    loose = (F.col("secret_word") == 0) & (F.col("assigned") == 0) & (F.col("transitions") < 0.15)
    return (
        F.when(named & ~plain & (F.col("digit_share") > 0.1) | formatted & (F.col("harmless_word") == 0), 1)
        .when(~named & ~formatted & (harmless | loose), 0).cast("double")
    )


def _label_counts(known: DataFrame) -> dict[float, int]:
    return {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}


def _likeliest(places: DataFrame, key: str) -> DataFrame:
    """One line for each row and token: its likeliest place, the first of several."""
    best = F.max(F.struct("probability", (-F.col("place")).alias("order"), "before")).alias("best")
    return places.groupBy("row", key, "token").agg(best).select(key, "token", "best.before", "best.probability")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", labelled: DataFrame | None = None, limit: int = 50_000,
                 trees: int = 20, depth: int = 6, least: float = 0.5) -> DataFrame:
    """``key, token, before, probability`` of the candidates that the forest takes for secrets.

    Every place of a token is judged; a row's token is listed once, with its highest probability and the words there.

    ``labelled`` holds known findings as ``token, before, after, label``; without it the scan's own certain cases
    are used.  The forest is trained on about ``limit`` of them at most, drawn per label: each label may fill half of the
    limit, and what one leaves free goes to the other, so rare secrets are not thinned out.  Every candidate is judged.
    If only one label occurs, certain cases decide alone.  Each row is scanned, repeated keys too; null and empty texts
    have no findings; other columns are not read.
    """
    found = staged(described(candidates(docs, key, text)), "secret-candidates")
    known = (found.withColumn("label", certain_label()) if labelled is None else described(labelled)).where("label is not null")
    counts = _label_counts(known := known.select(F.col("label").cast("double").alias("label"), *FEATURES))
    if sum(counts.values()) > limit:
        others = {x: min(limit / 2, sum(counts.values()) - n) for x, n in counts.items()}
        known = staged(known.sampleBy("label", {x: min(1.0, (limit - others[x]) / n) for x, n in counts.items()}, seed=5), "secret-training")
        counts = _label_counts(known)
    if len(counts) < 2:
        return _likeliest(found.where(certain_label() == 1).withColumn("probability", F.lit(1.0)), key)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5).fit(assembler.transform(known))
    scored = forest.transform(assembler.transform(found)).withColumn("probability", vector_to_array("probability")[1])
    return _likeliest(scored.where(F.col("probability") >= least), key)


def redact_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced by ``mark``; other columns stay as they are.

    Only rows with candidates meet the findings in a join; all others pass straight through.
    """
    secrets = staged(find_secrets(docs, key, text).groupBy(F.col(key).alias("_key")).agg(F.collect_set("token").alias("_tokens")), "secrets")
    has = F.coalesce(F.col(text).rlike(TOKEN), F.lit(False))
    longest = F.array_sort("_tokens", lambda a, b: F.length(b) - F.length(a))
    redacted = F.aggregate(longest, F.col(text), lambda whole, token: F.replace(whole, token, F.lit(mark)))
    joined = docs.where(has).join(secrets, F.col(key).eqNullSafe(F.col("_key")), "left")
    joined = joined.withColumn(text, F.when(F.col("_tokens").isNotNull(), redacted).otherwise(F.col(text)))
    return docs.where(~has).unionByName(joined.select(docs.columns))
