"""Personal data in texts, and the words that give its owners away.

Four kinds of identifiers are found by pattern: e-mail addresses, IP addresses,
payment cards and phone numbers.  Removing them is not always enough: a rare name
that shares its documents with an address time and again identifies it as well, also
in a text without the address.  The corpus tells which words do.  The information that a term reveals about an identifier is
their pointwise mutual information; as a share of all the information that naming
the identifier would give, it is compared with two thresholds.  Above the lower one
a term is generalised, above the upper one it is removed, wherever it occurs.  Every word is
rated, however it is written.  Long texts share many ordinary words with any identifier, so
a word counts only if it does so too often for chance, given how long those texts are.
Templates and edited copies repeat their words beside an address, too.  So a word must also
occur between different words, unless it is written as a name and seldom found elsewhere.

Everything is built-in Spark expressions.  Searches run over whole texts.  What is
counted is hashes of words, alone and together with the identifiers of their
document.  Counts are combined before they are shuffled, so an identifier or
a word in a third of all documents is as good as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

#: What each kind looks like, in the order of their spans.  Every pattern takes all it
#: can and never gives back (``++``), and does not begin inside a run that failed, so
#: the search stays linear on any text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Texts without these cannot hold the kind.
HINTS = {"email": "text LIKE '%@%'", "ip": "text LIKE '%.%.%.%'", "card": "true", "phone": "text LIKE '%+%'"}
WORD = r"\p{L}+"
NO_WORD = r"[^\p{L}]+"
SPAN = "struct<start: int, end: int, value: string>"
CONTEXT_CHARS = 60
PART = 256
BLOCK = 4096


def _quoted(pattern: str) -> str:
    return "r'" + pattern + "'"


def _running(rows: str, element: str, at: str, made: str, keep: str) -> str:
    """SQL for the array of ``made`` over those ``rows`` that ``keep``, in order.

    Each row ``x`` sees the running value ``{at}``, from 0, which ``at`` moves on.  Spark copies what an
    aggregate holds at every step.  So the rows are taken in parts of ``PART``: a first pass finds
    the value at the start of each, and the work stays linear in long texts.
    """
    part, count = f"slice(r, {PART} * i + 1, {PART})", f"sequence(0, CAST(size(r) / {PART} AS int))"
    starts = f"""aggregate({count}, array(0), (a, i) -> concat(a, array(
        aggregate({part}, element_at(a, -1), (at, x) -> {at.format(at='at')}))))"""
    own = f"""aggregate({part}, named_struct('at', get(o, i), 'own', CAST(array() AS array<{element}>)),
        (s, x) -> named_struct('at', {at.format(at='s.at')}, 'own', CASE WHEN {keep.format(at='s.at')}
            THEN concat(s.own, array({made.format(at='s.at')})) ELSE s.own END), s -> s.own)"""
    return f"""element_at(transform(array({rows}), r -> element_at(transform(array({starts}), o ->
        flatten(transform({count}, i -> {own}))), 1)), 1)"""


def _in_blocks(text: str, result: str) -> str:
    """SQL for ``result``, which may cut pieces from ``text`` with :func:`_cut`.

    Finding a place in a text means reading up to it, so long texts are first dealt into blocks.
    """
    blocks = f"transform(sequence(0, CAST(length({text}) / {BLOCK} AS int)), i -> substring({text}, i * {BLOCK} + 1, {BLOCK}))"
    return f"element_at(transform(array({blocks}), b -> {result}), 1)"


def _cut(start: str, size: str) -> str:
    """SQL for ``size`` characters from ``start`` on, counted from 0."""
    first, last = f"CAST(({start}) / {BLOCK} AS int)", f"CAST(({start} + {size}) / {BLOCK} AS int)"
    return f"substring(array_join(slice(b, {first} + 1, {last} - {first} + 1), ''), ({start}) % {BLOCK} + 1, {size})"


def find_all(text: str, pattern: str) -> Column:
    """``array<struct<start, end, value>>`` of a pattern's matches, leftmost first, not overlapping.

    ``text`` is an SQL expression; positions count characters from 0, ends are exclusive.
    """
    rows = f"""zip_with(split({text}, {_quoted(pattern)}, -1), regexp_extract_all({text}, {_quoted(pattern)}, 0),
                        (gap, value) -> struct(length(gap) AS gap, value AS value))"""
    spans = _running(
        rows, SPAN, "{at} + x.gap + coalesce(length(x.value), 0)",
        "named_struct('start', {at} + x.gap, 'end', {at} + x.gap + length(x.value), 'value', x.value)",
        "x.value IS NOT NULL")
    return F.expr(f"CASE WHEN {text} RLIKE {_quoted(pattern)} THEN {spans} ELSE CAST(array() AS array<{SPAN}>) END")


def _valid(kind: str) -> str:
    """An SQL condition on ``x.value`` that a match of the kind must meet."""
    digits = "regexp_replace(x.value, '[^0-9]', '')"
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return rf"x.value RLIKE r'^{part}(?:\.{part}){{3}}$'"
    if kind == "card":  # 16 to 19 digits; from the right every second one doubled, digits summed
        return f"""length({digits}) BETWEEN 16 AND 19 AND aggregate(
            sequence(1, length({digits})), 0, (sum, i) -> sum + CASE WHEN i % 2 = 1
                THEN CAST(substring({digits}, -i, 1) AS int)
                ELSE CAST(substring('0246813579', CAST(substring({digits}, -i, 1) AS int) + 1, 1) AS int) END
            ) % 10 = 0"""
    return f"length({digits}) BETWEEN 8 AND 15" if kind == "phone" else "true"


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with one array of ``(start, end, value)`` per kind added, and ``text`` never NULL."""
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    none = F.expr(f"CAST(array() AS array<{SPAN}>)")
    matched = texts.withColumns({kind: F.when(F.expr(HINTS[kind]), find_all("text", pattern)).otherwise(none)
                                 for kind, pattern in PATTERNS.items()})
    return matched.withColumns({kind: F.expr(f"filter({kind}, x -> {_valid(kind)})") for kind in PATTERNS})


def _words(text: str) -> str:
    """SQL for the words of ``text`` outside e-mail addresses, in order."""
    outside = f"CASE WHEN {text} LIKE '%@%' THEN regexp_replace({text}, {_quoted(PATTERNS['email'])}, ' ') ELSE {text} END"
    return f"filter(split({outside}, {_quoted(NO_WORD)}), w -> w != '')"


def words_of(text: str) -> Column:
    """Hashes of the distinct words outside e-mail addresses."""
    return F.expr(f"array_distinct(transform({_words(text)}, w -> xxhash64(lower(w))))")


def uses_of(text: str) -> Column:
    """One use of each of :func:`words_of`: ``(term, small, at, before, after)``.

    ``small`` tells whether the word begins with a small letter wherever it stands, ``at`` is its
    place among the words, ``before`` and ``after`` are its neighbours' hashes, NULL at the text's ends.
    """
    return F.expr(rf"""element_at(transform(array(transform({_words(text)}, w -> struct(
        xxhash64(lower(w)) AS term, w RLIKE r'^\p{{Ll}}' AS small))), u -> element_at(transform(array(sort_array(
            transform(u, (x, i) -> struct(x.term AS term, x.small AS small, i AS at,
                get(u, i - 1).term AS before, get(u, i + 1).term AS after)))),
            r -> filter(r, (x, i) -> NOT x.term <=> get(r, i - 1).term)), 1)), 1)""")


def disclosing_terms(found: DataFrame, docs: DataFrame, generalise_at: float, remove_at: float,
                     min_contexts: int) -> DataFrame:
    """Terms that reveal an identifier: ``(term, label)``, a word's hash and what takes the word's place.

    ``found`` has the ``uses`` of words in the documents with identifiers and the ``near``
    contexts of these, sorted by identifier.
    """
    placed = found.select("uses", F.size("uses").alias("n_words"), F.explode(F.expr("""transform(near, (x, i) -> struct(
        x.entity AS entity, xxhash64(x.sides.words) AS context,
        NOT x.entity <=> get(near, i - 1).entity AS first))""")).alias("at")).select("uses", "n_words", "at.*")
    # Each mention has a context on both sides.  What one document shows may always be chance.
    entities = materialize(placed.groupBy("entity").agg(
        F.count_if("first").alias("with_entity"), F.count("*").alias("mentions"),
        F.sum(F.when(F.col("first"), F.col("n_words"))).alias("beside_entity"))
        .where((2 * F.col("mentions") >= min_contexts) & (F.col("with_entity") > 1)).drop("mentions"), "personal-data-entities")
    together = placed.where("first").join(entities, "entity") \
        .select("entity", "with_entity", "beside_entity", "context", F.explode("uses").alias("use")) \
        .select("entity", "with_entity", "beside_entity", "context", "use.*")
    terms = materialize(docs.select(F.explode(words_of("text")).alias("term")).groupBy("term")
                        .agg(F.count("*").alias("with_term")), "personal-data-vocabulary")
    total, all_words = docs.count(), terms.agg(F.coalesce(F.sum("with_term"), F.lit(0))).first()[0]
    both, with_term, with_entity = F.col("both"), F.col("with_term"), F.col("with_entity")
    revealed = F.log(both * F.lit(total) / with_term / with_entity) / F.log(F.lit(total + 1) / with_entity)
    # By chance alone, a document with the term holds the identifier with the probability ``share``, and ``both``
    # or more of them do with one of exp(-surprise) at most.  Of all words beside all identifiers one may get that far.
    share = F.greatest(F.col("beside_entity") / F.lit(all_words), with_entity / F.lit(total))
    surprise = both * (F.log(both / with_term) - F.log(share)) + F.when(both == with_term, 0.0).otherwise(
        (with_term - both) * (F.log(1 - both / with_term) - F.log(1 - share)))
    telling = materialize(
        together.groupBy("entity", "with_entity", "beside_entity", "term")
        .agg(F.count("*").alias("both"), F.count_if(~F.col("small")).alias("named")).where("both > 1")
        .join(terms, "term").withColumn("revealed", revealed)
        .where((F.col("revealed") >= generalise_at) & (both / with_term > share)
               & (surprise >= F.log(F.lit(total + 1)) + F.log("beside_entity")))
        .select("entity", "term", "revealed", (2 * F.col("named") >= with_term).alias("is_name")), "personal-data-pairs")
    beside = found.select(F.explode("near").alias("near")).select("near.entity", F.explode("near.sides").alias("side")) \
        .select("entity", F.xxhash64("side.words").alias("context"), F.col("side.start").alias("from"),
                F.length("side.words").alias("size"), F.explode(find_all("side.words", WORD)).alias("word")).where(
        # A word at the edge of the context may be cut.
        f"(word.start > 0 OR from = 0 OR size < {CONTEXT_CHARS}) AND (word.end < size OR size < {CONTEXT_CHARS})"
    ).select("entity", F.xxhash64(F.lower("word.value")).alias("term"), F.lit("beside").alias("seen"), "context")
    seen = together.select("entity", "term", F.explode(F.expr("""filter(array(
        struct('name' AS seen, context AS context, NOT small AS holds), struct('before' AS seen, before AS context, true AS holds),
        struct('after' AS seen, after AS context, true AS holds)), x -> x.holds)""")).alias("at")) \
        .select("entity", "term", "at.seen", "at.context").unionByName(beside)
    return materialize(
        seen.join(telling, ["entity", "term"]).select("entity", "term", "revealed", "is_name", "seen", "context").distinct()
        .groupBy("entity", "term", "revealed", "is_name", "seen").count().where(F.col("count") >= min_contexts)
        .groupBy("entity", "term", "revealed", "is_name").agg(F.collect_set("seen").alias("seen"))
        # A name may always have the same neighbours, as its other half.
        .where("""is_name AND arrays_overlap(seen, array('name', 'beside'))
            OR array_contains(seen, 'before') AND array_contains(seen, 'after')""")
        .groupBy("term").agg(F.max("revealed").alias("revealed"))
        .select("term", F.when(F.col("revealed") >= remove_at, "").otherwise("[term]").alias("label")),
        "personal-data-terms")


def find_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every occurrence of ``terms (term, label)``: ``(text_key, term)``, one row per text that has any."""
    keyed = docs.select(text_key("text").alias("text_key"), "text")
    held = materialize(
        keyed.select("text_key", F.explode(words_of("text")).alias("term")).join(terms, "term")
        .groupBy("text_key").agg(F.map_from_entries(F.collect_set(F.struct("term", "label"))).alias("labels")),
        "personal-data-texts")
    rows = f"""zip_with(split(text, {_quoted(WORD)}, -1), regexp_extract_all(text, {_quoted(WORD)}, 0), (gap, word) -> struct(
        length(gap) AS gap, coalesce(length(word), 0) AS size, labels[xxhash64(lower(word))] AS label))"""
    spans = F.expr(_running(
        rows, SPAN, "{at} + x.gap + x.size",
        "named_struct('start', {at} + x.gap, 'end', {at} + x.gap + x.size, 'value', x.label)", "x.label IS NOT NULL"))
    # Few texts hold a term, so the join comes first and only its spans are shuffled to drop copies.  Each step
    # is a table of its own, so that Spark can split the joins on either side where a text has many copies.
    spans_of_docs = materialize(keyed.join(held, "text_key").select("text_key", spans.alias("term")), "personal-data-spans")
    return materialize(spans_of_docs.dropDuplicates(["text_key"]), "personal-data-text-spans")


def find_personal_data(docs: DataFrame, generalise_at: float = 0.6, remove_at: float = 0.9,
                       min_contexts: int = 3) -> DataFrame:
    """``(doc_id, text_key, email, ip, card, phone, term)`` for every row of ``docs (doc_id, text)``.

    Each kind is an array of spans ``(start, end, value)`` in order.  ``term`` has the
    words that reveal an identifier, wherever they occur outside e-mail addresses: its
    ``value`` is what takes the word's place.  A term must have shared a document with
    the identifier, or stood next to it, in ``min_contexts`` different contexts of the
    identifier, so copies of one text reveal nothing.  One that is not written as a name, or
    is found elsewhere more often, must have had as many different words before it and after
    it.  A NULL text counts as empty and has no spans; repeated rows stay.  ``text_key`` is a
    digest of the text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    entities = F.concat(*[F.expr(
        f"transform({kind}, x -> struct(xxhash64('{kind}', x.value) AS entity, x.start AS start, x.end AS end))")
        for kind in PATTERNS])
    before = f"greatest(x.start - {CONTEXT_CHARS}, 0)"
    near = F.expr(_in_blocks("text", f"""sort_array(transform(entities, x -> struct(x.entity AS entity, array(
        struct({before} AS start, {_cut(before, f"least(x.start, {CONTEXT_CHARS})")} AS words),
        struct(x.end AS start, {_cut("x.end", str(CONTEXT_CHARS))} AS words)) AS sides)))"""))
    found = materialize(
        find_identifiers(docs).withColumn("entities", entities)
        .select("doc_id", text_key("text").alias("text_key"), *PATTERNS, F.when(F.size("entities") > 0, near).alias("near"),
                F.when(F.size("entities") > 0, uses_of("text")).alias("uses")), "personal-data")
    terms = disclosing_terms(found.where("size(near) > 0"), docs, generalise_at, remove_at, min_contexts)
    outside = F.expr("filter(term, t -> NOT exists(email, x -> t.start < x.end AND t.end > x.start))")
    return found.drop("near", "uses").join(find_terms(docs, terms), "text_key", "left") \
        .withColumn("term", F.coalesce(outside, F.expr(f"CAST(array() AS array<{SPAN}>)")))


def text_key(text: str) -> Column:
    """A digest that equal texts share."""
    return F.concat_ws(":", F.xxhash64(text), F.crc32(text), F.length(text))


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind and every telling term taken out.

    Overlapping identifiers become one, named for the first.  All other columns stay;
    a NULL text stays NULL.
    """
    labelled = F.concat(*[F.expr(
        f"transform({kind}, x -> struct(x.start AS start, x.end AS end, '[{kind}]' AS value))")
        for kind in PATTERNS], F.col("term"))
    spans = find_personal_data(docs, **thresholds).select("text_key", F.sort_array(labelled).alias("spans")) \
        .where("size(spans) > 0").dropDuplicates(["text_key"])
    # Each span adds the text since the last one and its label, unless it lies inside the last.
    pieces = _running("s.spans", "string", "greatest({at}, x.end)",
                      f"concat({_cut('{at}', '(x.start - {at})')}, x.value)", "x.start >= {at}")
    rest = "substring(text, aggregate(s.spans, 0, (at, x) -> greatest(at, x.end)) + 1)"
    clean = F.expr(_in_blocks("text", f"concat(array_join({pieces}, ''), {rest})"))
    keyed = docs.alias("d").join(spans.alias("s"), text_key("d.text") == F.col("s.text_key"), "left")
    return keyed.select(*[F.when(F.col("s.spans").isNull(), F.col("d.text")).otherwise(clean).alias("text")
                          if name == "text" else F.col(f"d.`{name}`") for name in docs.columns])
