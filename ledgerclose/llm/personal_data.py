"""Finding personal data by its form, and more of it by the words that surround it.

The seeds are values of a known form, and values that a field name such as ``password:`` announces.
The contexts in which they stand become patterns, reliable patterns vouch for other identifiers, and
those vouch for further patterns, as in Agichtein and Gravano, "Snowball" (2000). Dates and amounts
compete as a class of their own, so that contexts which take any number earn no trust. Everything
here is a DataFrame expression.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose.llm.columns import unique_column_name
from ledgerclose.operators.generic.joins import join_aggregated, union_tables
from ledgerclose.sources.folders import materialize

# Possessive quantifiers and look-behinds keep time linear and the stack flat on very long runs.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# The kind of span that patterns discover: a group of digits, or a word with a digit or an @.
DISCOVERED_KIND = "identifier"
_CANDIDATE_REGEX = (
    r"(?<![\p{L}\w@])(?:\(?[0-9](?:[ ()./-]{0,2}[0-9])++(?![\p{L}\w@])"
    r"|(?<![\p{L}\w@][.+/-])(?=[\p{L}_.+/-]{0,64}+[0-9@])[\p{L}\w@]++(?:[.+/-][\p{L}\w@]++)*+)"
)
_MIN_CANDIDATE_LENGTH = 6

# Names of fields that, followed by a colon or an equals sign, announce an identifier of some kind.
SEED_FIELDS = {
    "credential": "password|passwd|secret|token|(?:api|access|secret)[ _-]?key",
    "bank_account": "iban|account[ _-]?number",
    "official_id": "ssn|passport|(?:passport|social security|tax)[ _-]?(?:number|id)",
}

# Numbers that identify nobody: dates, spans of years, decimal amounts and version numbers.
_NON_PII_KIND = "ordinary"
_NON_PII_REGEX = (
    r"^(?:\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]\d{2,4}|[12]\d{3} ?[/-] ?[12]\d{3}"
    r"|\d+\.\d\d?|v?\d\d?\.\d\d?\.\d{1,3})$"
)

_KINDS = [*SEED_REGEXES, DISCOVERED_KIND]
_CONTEXT_CHARACTERS = 60
_SPANS_SCHEMA = "array<struct<kind string, start long, end long, resembles string, confidence double>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """When a pattern is trusted, and how many times discoveries may lead to further ones.

    A pattern's confidence in a kind is the confidence of its values of that kind, over one more
    than the number of all its values; one of unknown kind counts as ``unknown_weight`` there.
    """

    iterations: int = 3
    min_values: int = 4
    min_confidence: float = 0.7
    unknown_weight: float = 0.1


def find_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """One row per input row: ``doc_id`` and its ``spans``, by start and then by kind.

    A span has a kind, start and end in code points (end exclusive), the kind that it ``resembles``
    and a confidence. Each seed form is matched leftmost without overlap, and matches that fail its
    test are dropped: address parts up to 255, 14 to 19 card digits with a Luhn sum, 10 to 15 phone
    digits. Values in the ``SEED_FIELDS`` and those that patterns discover are of kind
    ``identifier`` wherever they stand, and overlap none of these. ``seeds`` may name further known
    identifiers, as ``value`` and ``kind``.

    Patterns count distinct values, so copies and repeated rows add no trust; each gets its spans.
    Null and empty texts have none, long texts are read whole, null ids pass through, and other
    columns are ignored.
    """
    each_copy = F.explode(F.sequence(F.lit(1), "copies"))
    rows = _spans_by_row(docs, bootstrap, seeds).withColumn("copy", each_copy)
    return rows.select("row.doc_id", "spans")


def redact(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """All rows, with what :func:`find_personal_data` finds replaced by marks such as ``<email>``.

    Overlapping spans share the mark of the first. Null texts and all other columns stay unchanged.
    """
    name = unique_column_name(docs, "found")
    found = _spans_by_row(docs, bootstrap, seeds).select(
        F.struct("row", "spans").alias(name)
    )

    def mask(so_far: Column, span: Column) -> Column:
        kept = F.substring("text", so_far.end + 1, span.start - so_far.end)
        added = F.when(
            span.start >= so_far.end, F.format_string("%s<%s>", kept, span.kind)
        )
        text = F.concat_ws("", so_far.text, added)
        return F.struct(
            text.alias("text"), F.greatest(so_far.end, span.end).alias("end")
        )

    masked = F.aggregate(
        F.col(name).spans,
        F.expr("struct('' as text, 0L as end)"),
        mask,
        lambda so_far: F.concat(so_far.text, F.substr("text", so_far.end + 1)),
    )
    joined = docs.join(found.hint("rebalance"), _row_key() == F.col(name).row)
    return joined.withColumn("text", masked).drop(name)


def _row_key() -> Column:
    """The hash tells apart rows that share an id or lack one."""
    return F.struct("doc_id", F.xxhash64("text"))


def _spans_by_row(
    docs: DataFrame, bootstrap: BootstrapConfig, seeds: DataFrame | None
) -> DataFrame:
    """Each distinct ``row`` with its ``spans`` and its number of ``copies``."""
    found = materialize(_extract_mentions(docs.select(_row_key().alias("row"), "text")))
    mentions = found.filter("kind is not null")
    candidates = mentions.filter(F.col("kind") == DISCOVERED_KIND)
    certain = mentions.filter(F.col("kind") != DISCOVERED_KIND)

    evident = F.when(F.col("value").rlike(_NON_PII_REGEX), _NON_PII_KIND).otherwise(
        F.col("announced")
    )
    known = union_tables(
        certain.select("value", "kind"),
        candidates.select("value", evident.alias("kind")).dropna(),
        *([] if seeds is None else [seeds.select("value", "kind").dropna()]),
    )
    labels = _propagate_labels(mentions, known, bootstrap).filter(
        F.col("resembles") != _NON_PII_KIND
    )
    spans = union_tables(
        found.filter("kind is null"),
        certain.withColumns({"resembles": F.col("kind"), "confidence": F.lit(1.0)}),
        candidates.join(labels, "value"),
    )
    span = F.struct(
        "start",
        F.array_position(F.lit(_KINDS), F.col("kind")),
        F.struct("kind", "start", "end", "resembles", "confidence").alias("span"),
    )
    in_order = F.sort_array(F.collect_list(F.when(F.isnotnull("kind"), span)))["span"]
    return spans.groupBy("row").agg(
        in_order.cast(_SPANS_SCHEMA).alias("spans"), F.max("copies").alias("copies")
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Valid seeds and free candidates with their patterns, and one row of no kind per text."""
    text = F.col("text")
    matches = [
        F.when(F.col("worth_searching"), _extract_matches(kind, form)).otherwise(
            F.array()
        )
        for kind, form in {**SEED_REGEXES, DISCOVERED_KIND: _CANDIDATE_REGEX}.items()
    ]
    placed = (
        texts.withColumn("worth_searching", text.rlike("[0-9@]"))
        .select("row", F.inline(F.concat(F.array(F.lit(None)), *matches)))
        .groupBy("row", "kind", "number", "value", "gap", "before", "after")
        .agg(F.count("*").alias("copies"))
        .repartition("row")
        .withColumn(
            "end",
            F.sum(F.col("gap") + F.length("value")).over(
                Window.partitionBy("row", "kind").orderBy("number")
            ),
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .filter(_is_valid())
    )
    is_seed = F.col("kind") != DISCOVERED_KIND
    by_row = Window.partitionBy("row")
    seed_reaches = F.max(F.when(is_seed, F.col("end"))).over(by_row.orderBy("start"))
    seed_follows = F.min(F.when(is_seed, F.col("start"))).over(
        by_row.orderBy(F.desc("start"))
    )
    overlapped = ~is_seed & (
        (seed_reaches > F.col("start")) | (seed_follows < F.col("end"))
    )
    return (
        placed.withColumn("overlapped", overlapped)
        .filter("overlapped is not true")
        .select(
            "row",
            "copies",
            "kind",
            "value",
            "start",
            "end",
            _kind_from_field_name(),
            _context_patterns(),
        )
    )


def _extract_matches(kind: str, form: str) -> Column:
    """A form's matches in ``text``, each with the length of the gap before it and its context."""
    pieces = F.struct(
        F.regexp_extract_all("text", F.lit(form), 0).alias("values"),
        F.split("text", form).alias("gaps"),
    )

    def described(found: Column) -> Column:
        return F.transform(
            found["values"],
            lambda value, number: F.struct(
                F.lit(kind).alias("kind"),
                number.alias("number"),
                value.alias("value"),
                F.length(found["gaps"][number]).alias("gap"),
                F.right(found["gaps"][number], F.lit(_CONTEXT_CHARACTERS)).alias(
                    "before"
                ),
                F.left(found["gaps"][number + 1], F.lit(_CONTEXT_CHARACTERS)).alias(
                    "after"
                ),
            ),
        )

    # Passing the pieces as a lambda's argument has them computed once, not once per match.
    return F.flatten(F.transform(F.array(pieces), described))


def _is_valid() -> Column:
    digits = "regexp_replace(value, '[^0-9]', '')"
    luhn_terms = (
        f"transform(split(reverse({digits}), ''), (digit, place) -> "
        "if(place % 2 = 0, int(digit), int(digit) * 2 - if(digit > '4', 9, 0)))"
    )
    return F.expr(f"""
        case kind
            when 'ip' then forall(split(value, '[.]'), part -> try_cast(part as double) <= 255)
            when 'card' then length({digits}) between 14 and 19
                and aggregate({luhn_terms}, 0, (total, term) -> total + term) % 10 = 0
            when 'phone' then length({digits}) between 10 and 15
            when '{DISCOVERED_KIND}' then length(value) >= {_MIN_CANDIDATE_LENGTH}
                and value rlike '[0-9@]'
            else true
        end""")


def _kind_from_field_name() -> Column:
    """The kind whose field name stands just ``before`` a value, if any."""
    kinds = (
        F.when(
            F.col("before").rlike(
                rf"""(?i)(?<!\p{{L}})(?:{names})["']? *[:=] *["']?\z"""
            ),
            kind,
        )
        for kind, names in SEED_FIELDS.items()
    )
    return F.coalesce(*kinds).alias("announced")


def _context_patterns() -> Column:
    """The word before, the two before, the two after, and the words on both sides, in one line."""

    def words(context: Column) -> Column:
        return F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)

    before = F.reverse(words(F.substring_index("before", "\n", -1)))
    after = words(F.substring_index("after", "\n", 1))
    slot, space = F.lit(" _ "), F.lit(" ")
    return F.array_compact(
        F.array(
            F.concat(F.get(before, 0), slot),
            F.concat(F.get(before, 1), space, F.get(before, 0), slot),
            F.concat(slot, F.get(after, 0), space, F.get(after, 1)),
            F.concat(F.get(before, 0), slot, F.get(after, 0)),
        )
    ).alias("patterns")


def _propagate_labels(
    mentions: DataFrame, known: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Each known or discovered ``value``, the kind that it ``resembles`` and the ``confidence``."""
    edges = materialize(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    labels = materialize(
        known.groupBy("value").agg(
            F.min("kind").alias("resembles"), F.lit(1.0).alias("confidence")
        )
    )
    for _ in range(bootstrap.iterations):
        graph = edges.join(labels, "value", "left")
        unknown = graph.filter("resembles is null").select("pattern", "value")
        # The patterns of one mention overlap, so a value takes its best, not their combination.
        discovered = materialize(
            join_aggregated(unknown, _trusted_patterns(graph, bootstrap), ["pattern"])
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "resembles")).alias("best"))
            .select("value", "best.*")
        )
        if discovered.isEmpty():
            break
        labels = labels.unionByName(discovered)
    return labels


def _trusted_patterns(graph: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    weight = F.when(F.isnull("resembles"), bootstrap.unknown_weight).otherwise(1.0)
    evidence = F.sum(weight * F.col("values")).over(Window.partitionBy("pattern"))
    return (
        graph.groupBy("pattern", "resembles")
        .agg(F.count("*").alias("values"), F.sum("confidence").alias("support"))
        .withColumn("confidence", F.round(F.col("support") / (evidence + 1), 6))
        .filter(F.col("values") >= bootstrap.min_values)
        .filter(F.col("confidence") >= bootstrap.min_confidence)
        .select("pattern", "resembles", "confidence")
    )
