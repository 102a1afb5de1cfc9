"""Finding personal data in text: email and IP addresses, card and phone numbers.

Exact patterns find the plain forms. Looser patterns propose further spans, such
as phone numbers without a country code. Labelers vote on every span: the
exact pattern, lists of known parts (domains, card issuers, ...), words nearby
and a check of its form. No span is labelled by hand: expectation maximisation
finds how reliable each labeler is from how they agree, and the labels it gives
train the classifier that decides which proposed spans are added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outfitry.llm.text import read_documents
from outfitry.session import materialize

KINDS = ("email", "ip", "card", "phone")
# Exact forms. Possessive quantifiers and the conditions on what stands before keep
# the time in proportion to the text; they match the same spans as plain ones.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])(?:[0-9][\x20-]?){15,18}[0-9](?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Forms that are personal data only at times.
LOOSE = {
    "email": r"[A-Za-z0-9._%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{2,24}){1,4}",
    "ip": r"(?<![0-9A-Fa-f:.])(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}|[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])(?:(?:[0-9]{4}[ ./-]?){3}[0-9]{4}|3[47][0-9]{2}[ ./-]?[0-9]{6}[ ./-]?[0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9])\(?[0-9]{3}\)?[ ./-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
HINT = r"[0-9@]|\(at\)|\[at\]"  # texts without it hold none of these forms
# What known values look like.
KNOWN = {
    "email": r"(?i)(?:\.|dot\)? ?|dot\]? ?)(?:com|org|net|edu|gov|info|io|co|uk|de|fr|es|it|nl|ch|at|eu|us|ca|au)$",
    "ip": r"^(?!0+\.|255\.)[0-9A-Fa-f]",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35)",
    "phone": r"^\(?[2-9]",
}
# Words nearby that speak for a kind, and those that speak against any.
CUES = {
    "email": r"(?i)\b(?:e-?mail|contact|write to|kontakt|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|host|server|client|address|adresse)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|fax|mobile|cell|telefon|téléphone|teléfono)\b",
}
AGAINST = r"(?i)\b(?:version|isbn|order|token|serial|invoice|page|part|sku)\b"
NEARBY = 40  # characters on each side
LABELERS = 4
PROPOSED = "kind is not null and not exact"
ROUNDS = 25


def _spans(text: Column, kind: int, pattern: str, exact: bool) -> Column:
    """All matches of a pattern in a text, with the length of what lies between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    return F.transform(found, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), F.lit(exact).alias("exact"), i.alias("i"), m.alias("match"),
        F.length(between[i]).alias("gap"),
        F.concat_ws(" ", F.right(between[i], F.lit(NEARBY)), F.left(between[i + 1], F.lit(NEARBY))).alias("near")))


def _by_kind(patterns: dict[str, str], value: Column) -> Column:
    """Whether a value matches the pattern of its kind."""
    return reduce(lambda rest, k: F.when(F.col("kind") == KINDS.index(k), value.rlike(patterns[k])).otherwise(rest),
                  KINDS, F.lit(False))


def passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers, from the right: every second digit counts double."""
    n = F.length(digits)
    one = lambda i: (F.substr(digits, n - i, F.lit(1)).cast("int") * (1 + i % 2))
    total = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda s, i: s + F.floor(one(i) / 10).cast("int") + one(i) % 10)
    return total % 10 == 0


def _is_valid(match: Column, digits: Column) -> Column:
    """What an exact match must meet beside its pattern."""
    small = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    parts = match.rlike(rf"^{small}(?:\.{small}){{3}}$")
    return (F.when(F.col("kind") == 0, True).when(F.col("kind") == 1, parts)
            .when(F.col("kind") == 2, F.length(digits).between(16, 19) & passes_luhn(digits))
            .otherwise(F.length(digits).between(8, 15)))


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exact and proposed spans: row, id, kind, exact, start, end and the labelers' votes.

    A document without any still has a row, with a null kind, as do exact matches
    that are not valid.
    """
    text = F.when(F.col(text_col).rlike(HINT), F.col(text_col))
    lists = [_spans(text, i, patterns[k], patterns is EXACT) for patterns in (EXACT, LOOSE) for i, k in enumerate(KINDS)]
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.concat(*lists).alias("spans"))
            .select("row", "id", F.explode_outer("spans").alias("span")).select("row", "id", "span.*"))
    order = Window.partitionBy("row", "kind", "exact").orderBy("i")
    length, digits = F.length("match"), F.regexp_replace("match", "[^0-9]", "")
    placed = (rows.withColumn("end", F.sum(F.col("gap") + length).over(order))
              .withColumn("start", F.col("end") - length)
              .withColumn("failed", F.col("exact") & ~_is_valid(F.col("match"), digits))
              .withColumn("exact", F.col("exact") & ~F.col("failed"))
              .withColumn("kind", F.when(~F.col("failed"), F.col("kind"))))
    # The exact pattern votes for what its own matches overlap.
    along = Window.partitionBy("row", "kind").orderBy("start", "end")
    earlier = F.max(F.when(F.col("exact"), F.col("end"))).over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = F.min(F.when(F.col("exact"), F.col("start"))).over(along.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    overlaps = F.coalesce(earlier > F.col("start"), F.lit(False)) | F.coalesce(later < F.col("end"), F.lit(False))
    form = (F.when(F.col("kind") == 2, passes_luhn(digits)).when(F.col("kind") == 3, F.length(digits).between(10, 11))
            .otherwise(length.between(6, 80)))
    vote = lambda yes, no: F.when(yes, 2).when(no, 0).otherwise(1)  # for, against, none
    known = _by_kind(KNOWN, F.col("match"))
    return placed.withColumn("known_exact", overlaps).select(
        "row", "id", "kind", "exact", "start", "end", F.col("known_exact").alias("overlaps"),
        F.array(vote(F.col("known_exact"), F.lit(False)), vote(known, ~known),
                vote(_by_kind(CUES, F.col("near")), F.col("near").rlike(AGAINST)), vote(form, ~form)).alias("votes"),
        F.array(F.concat(F.lit("length "), F.col("kind"), F.lit(" "), F.least(F.floor(length / 4), F.lit(9))),
                F.concat(F.lit("begins "), F.col("kind"), F.lit(" "), F.translate(F.left("match", F.lit(1)), "123456789", "000000000")),
                F.concat(F.lit("parts "), F.col("kind"), F.lit(" "), F.least(F.regexp_count("match", F.lit("[^A-Za-z0-9]")), F.lit(9)))
                ).alias("features"))


def label_patterns(spans: DataFrame) -> DataFrame:
    """(votes, p): the probability that a span with these votes is personal data.

    Dawid and Skene's model of independent labelers. There are at most 3^4
    different votes, so all rounds run on one small row.
    """
    patterns = spans.where(PROPOSED).groupBy("votes").count().agg(F.collect_list(F.struct("votes", "count")).alias("seen"))
    # rates[3 * labeler + vote] is how often the labeler votes so on personal data; others, on the rest.
    start = "named_struct('prior', 0.5D, 'rates', {yes}, 'others', {no})".format(
        yes="array_repeat(array(0.1D, 0.2D, 0.7D), 4)", no="array_repeat(array(0.6D, 0.3D, 0.1D), 4)")
    fit = lambda rates: f"aggregate(sequence(0, {LABELERS - 1}), 1D, (p, l) -> p * m.{rates}[l][x.votes[l]])"
    p = f"m.prior * {fit('rates')} / (m.prior * {fit('rates')} + (1 - m.prior) * {fit('others')})"
    labelled = f"transform(seen, x -> named_struct('votes', x.votes, 'n', x.count, 'p', {p}))"
    add = lambda weight, when="true": f"aggregate(s, 0D, (t, x) -> t + if({when}, x.n * {weight}, 0D))"
    rates = lambda weight: (f"transform(sequence(0, {LABELERS - 1}), l -> transform(sequence(0, 2), v -> "
                            f"(1D + {add(weight, 'x.votes[l] = v')}) / (3D + {add(weight)})))")
    # transform over a one-element array gives the labelled spans a name.
    step = (f"element_at(transform(array({labelled}), s -> named_struct('prior', (1D + {add('x.p')}) / (2D + {add('1D')}), "
            f"'rates', {rates('x.p')}, 'others', {rates('(1D - x.p)')})), 1)")
    model = f"aggregate(sequence(1, {ROUNDS}), {start}, (m, round) -> {step})"
    final = f"element_at(transform(array({model}), m -> {labelled}), 1)"
    return patterns.select(F.explode(F.expr(final)).alias("x")).select("x.votes", "x.p")


def train_classifier(spans: DataFrame) -> DataFrame:
    """(feature, weight): log odds for personal data of each feature of a span, by naive Bayes.

    Learns from all proposed spans, labelled by the votes of the labelers. Row
    '' holds the log odds of the labels as a whole. Features are few: kinds,
    lengths and counts up to 9.
    """
    labelled = spans.where(PROPOSED).join(F.broadcast(label_patterns(spans)), "votes")
    sums = (labelled.select("p", F.explode(F.concat("features", F.array(F.lit("")))).alias("feature"))
            .groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")))
    odds = F.log((F.col("yes") + 1) / (F.col("no") + 1))
    overall = F.max(F.when(F.col("feature") == "", odds)).over(Window.partitionBy())
    return sums.select("feature", F.when(F.col("feature") == "", odds).otherwise(odds - overall).alias("weight"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and `spans`, an array of (kind, start, end, exact).

    Spans are sorted by kind, then start; positions count characters, ends are
    exclusive. Exact spans are always there. Others are added where the
    classifier and the votes find personal data more likely than not, unless they
    overlap an exact span of their kind. Null and empty texts have none, repeated
    rows are searched each, an empty table gives no rows, and other columns are
    ignored.
    """
    spans = materialize(find_spans(docs, id_col, text_col))
    model = train_classifier(spans).collect()
    weights = F.create_map(*(F.lit(x) for r in model for x in (r["feature"], r["weight"]))) if model else None
    score = F.lit(0.0)
    if weights is not None:
        score = F.aggregate(F.concat("features", F.array(F.lit(""))), F.lit(0.0),
                            lambda s, f: s + F.coalesce(weights[f], F.lit(0.0)))
    # Votes count once more: a span that no labeler supports is not added.
    supported = F.size(F.filter("votes", lambda v: v == 2)) > F.size(F.filter("votes", lambda v: v == 0))
    added = F.expr(PROPOSED) & ~F.col("overlaps") & (score > 0) & supported
    one = F.when(F.col("exact") | added, F.struct("kind", "start", "end", "exact"))
    return (spans.groupBy("row", "id").agg(F.array_sort(F.collect_list(one)).alias("spans"))
            .select(F.col("id").alias(id_col), "spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: exact finds per kind, their digest, and all spans as text."""
    found = personal_data(read_documents(spark, data_dir))
    names = F.array(*map(F.lit, KINDS))
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    exact = F.filter("spans", lambda s: s["exact"])
    count = lambda kind: F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)),
                        F.sha2(write(exact), 256).alias("base_sha256"), write(F.col("spans")).alias("spans"))
