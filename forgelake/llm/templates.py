"""Texts as templates, in which numbers, names and units are typed placeholders. All of it is SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

NUMBER, NAME, UNIT = 1, 2, 3

# A word, a number with its separators, or a sign that is a unit.
_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥°]|(?<=[0-9])%"

_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
_UNIT_SYMBOLS = """
    $ € £ ¥ ° % mm cm m km ft mi mg g kg lb lbs oz ml l min h hr mph kph percent foot feet inch inches
"""
_UNIT_NOUNS = """
    meter metre centimeter centimetre kilometer kilometre yard mile gram kilogram ounce pound ton liter litre cup pint
    gallon second minute hour day week month year cent dollar euro degree
"""
_UNITS = [
    *_UNIT_SYMBOLS.split(),
    *(noun + ending for noun in _UNIT_NOUNS.split() for ending in ("", "s")),
]
# Words that often open a sentence, and are no names for having a capital there.
_SENTENCE_STARTERS = """
    a after an and as at before but by calculate each every find for from given he her his how i if in it on she so
    suppose that the their then there these they this to we what when where which who why with you
""".split()


def build_templates(texts: DataFrame, key: str, with_names: bool = True) -> DataFrame:
    """``key``, the lower-cased ``words`` of ``text``, and its ``template``: per word, a placeholder or its hash.

    A name is a word that starts with a capital and a small letter, unless it is a common opening of a sentence.
    """
    return _with_template(_tokenize(texts, key), with_names)


def is_placeholder(code: Column) -> Column:
    """Whether an entry of a template stands for a number, a name or a unit."""
    return code.between(NUMBER, UNIT)


def build_template_windows(templates: DataFrame, widths: list[int]) -> DataFrame:
    """Every window of each of the ``widths``, with its ``start``, ``fingerprint``, ``words`` and ``template``.

    A window that is mostly placeholders would match any table of numbers or list of names. It is ``literal``: its
    fingerprint is that of its words, so that it only matches them.
    """
    return _explode_windows(
        templates.withColumn("width", explode(lit(widths))).withColumn(
            "widened", lit(False)
        )
    )


def widen_literal_windows(templates: DataFrame, widths: list[int]) -> DataFrame:
    """The literal windows of the widest kind, each grown in every shortest way until it can match by its template.

    That takes as many ordinary words as any other window of that width has, or else the whole text. A text with fewer
    of them than even the narrowest window needs is a bare list of values, and has no wording to be known by.
    """
    width = max(widths)
    enough = (max(widths) + 1) // 2
    fewest = (min(widths) + 1) // 2
    at = col("at")
    first = col("first")
    n_words = F.size("template")
    n_ordinary = F.size("ordinary")
    places = array_compact(
        transform("template", lambda code, place: when(~is_placeholder(code), place))
    )
    starts = when(
        n_ordinary >= fewest, sequence(lit(0), greatest(n_words - width, lit(0)))
    )
    placed = (
        templates.filter(n_words >= min(widths))
        .withColumn("ordinary", places)
        .withColumn("at", explode(starts))
    )

    def ordinary_before(end: Column) -> Column:
        return F.size(F.filter("ordinary", lambda place: place < end))

    size = least(lit(width), n_words)
    needed = least(lit(enough), n_ordinary)
    before = ordinary_before(at)
    through = ordinary_before(at + size)
    firsts = sequence(
        greatest(through - needed, lit(0)), least(before, n_ordinary - needed)
    )
    grown = placed.filter(2 * (through - before) < size).withColumn(
        "first", explode(firsts)
    )
    start = least(at, col("ordinary")[first])
    end = greatest(at + size, col("ordinary")[first + needed - 1] + 1)
    spans = grown.withColumns(
        {"widened": lit(True), "start": start, "width": end - start}
    )
    return _slice_windows(spans.drop("ordinary", "at", "first"))


def compute_window_seeds(windows: DataFrame, widths: list[int]) -> DataFrame:
    """The distinct ``seed`` hashes, by one of which ``seeded_windows`` finds any occurrence of the ``windows``.

    Each has the ``shapes`` of its windows, so that a wide one is built only where it may match.
    """
    length, stride = _seed_spacing(widths)
    shifted = windows.withColumn("at", explode(sequence(lit(0), lit(stride - 1))))
    seed = _digest_by_window_type(
        lambda name: xxhash64(*_array_elements(name, length))
    ).alias("seed")
    return shifted.groupBy(seed).agg(
        collect_set(struct(F.size("words").alias("width"), "widened")).alias("shapes")
    )


def find_seeded_windows(
    texts: DataFrame, key: str, widths: list[int], seeds: DataFrame
) -> DataFrame:
    """The windows of the texts that hold one of the ``seeds`` and have one of its shapes, which loses no match.

    A seed is half a window. They are taken from a text just often enough for each window to hold a whole one, so every
    word is read once at most, in generated code, and whole windows are built only around the few seeds that are known.
    """
    length, stride = _seed_spacing(widths)
    at, last = col("at"), F.size("tokens") - length
    places = explode(when(last >= 0, sequence(lit(0), last, lit(stride))))
    tokens = dict(
        zip(
            (f"word_{shift}" for shift in range(length)),
            _array_elements("tokens", length),
            strict=True,
        )
    )
    read = _tokenize(texts, key).withColumn("at", places)
    read = read.withColumns({name: lower(token) for name, token in tokens.items()})
    hashes = array(
        xxhash64(*(_encode_token(token, col(name)) for name, token in tokens.items())),
        xxhash64(*tokens),
    )

    # A seed answers for the windows that start after the seed before it, up to its own place.
    first = greatest(at - stride + 1, lit(0))
    around = F.slice("tokens", first + 1, at - first + max(widths)).alias("tokens")
    probes = read.withColumn("seed", explode(hashes)).select(
        key, "seed", at, first.alias("first"), around
    )
    windows = _explode_windows(
        _with_template(probes.join(seeds, "seed"))
        .select("*", inline("shapes"))
        .drop("shapes")
    )
    own = windows.withColumn("start", col("first") + col("start")).filter(
        col("start") <= at
    )
    return own.drop("seed", "at", "first")


def _explode_windows(sized: DataFrame) -> DataFrame:
    """Every window of each row's ``width``."""
    last = F.size("template") - col("width")
    return _slice_windows(
        sized.withColumn("start", explode(when(last >= 0, sequence(lit(0), last))))
    )


def _slice_windows(spans: DataFrame) -> DataFrame:
    """Each row's window of ``width`` words from ``start`` on. One that was ``widened`` is never literal."""
    width = col("width")
    cut = spans.withColumns(
        {name: F.slice(name, col("start") + 1, width) for name in ("words", "template")}
    )
    literal = ~col("widened") & (
        2 * F.size(F.filter("template", is_placeholder)) > width
    )
    return (
        cut.withColumn("literal", literal)
        .drop("width")
        .withColumn("fingerprint", _digest_by_window_type(xxhash64))
    )


def _tokenize(texts: DataFrame, key: str) -> DataFrame:
    return texts.select(
        key, regexp_extract_all("text", lit(_TOKEN_PATTERN), 0).alias("tokens")
    )


def _with_template(tokenized: DataFrame, with_names: bool = True) -> DataFrame:
    words = tokenized.withColumn(
        "words", transform("tokens", lambda token: lower(token))
    )
    template = zip_with(
        "tokens", "words", lambda token, word: _encode_token(token, word, with_names)
    )
    return words.withColumn("template", template).drop("tokens")


def _encode_token(token: Column, word: Column, with_names: bool = True) -> Column:
    """The template's entry for a ``token``, whose lower case is ``word``."""
    known = when((word >= "0") & (word < ":") | word.isin(_NUMBER_WORDS), NUMBER).when(
        word.isin(_UNITS), UNIT
    )
    if with_names:
        known = known.when(
            (token != word)
            & token.rlike(r"^\p{Lu}\p{Ll}")
            & ~word.isin(_SENTENCE_STARTERS),
            NAME,
        )
    return known.otherwise(xxhash64(word))


def _digest_by_window_type(digest: Callable[[str], Column]) -> Column:
    """The digest of a literal window's words, or of any other's template."""
    return when(col("literal"), digest("words")).otherwise(digest("template"))


def _seed_spacing(widths: list[int]) -> tuple[int, int]:
    """The words of a seed, and the longest step between seeds at which the narrowest window still holds one."""
    length = (min(widths) + 1) // 2
    return length, min(widths) - length + 1


def _array_elements(name: str, length: int) -> list[Column]:
    """So many entries of an array, from the place ``at`` on."""
    return [col(name)[col("at") + shift] for shift in range(length)]
