"""JSON quote envelopes: strict decoding, validation and encoding.

An envelope is one JSON object per message with one key per ticker, each entry
holding ``{"quote": {"symbol", "companyName", "latestPrice", ...}}``. Decoding
is strict (double quotes only, no NaN tokens). When an outer key repeats, only
its last entry counts; the outer key is otherwise ignored and the symbol comes
from the inner quote.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickboard.functions.prices import DECIMAL_TEXT, is_valid_price
from tickboard.schemas import QUOTE, RAW_ENVELOPE

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
}

ENTRY = T.StructType([T.StructField("quote", QUOTE)])
# A well-formed envelope and a mark behind it, read in one go.
MARKED = T.ArrayType(T.MapType(T.StringType(), ENTRY))
OBJECTS = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))

# Fault texts, in the order they are checked.
NULL_MESSAGE = "null message"
NOT_AN_OBJECT = "not a strict JSON object"
ENTRY_NOT_OBJECT = "entry is not an object"
NO_QUOTE = "entry without quote"
NO_SYMBOL = "quote without symbol"
NO_PRICE = "quote without price"
BAD_PRICE = "price is not a finite decimal"


def _is_whole(value: Column) -> Column:
    """Whether the text is one JSON value with nothing after it.

    The parser stops at the end of the first value. So the text is put inside an object that ends
    with a hash of it: only if nothing follows the value does that hash come back as second entry.
    """
    end = F.xxhash64(value).cast("string")
    outer = F.from_json(F.concat(F.lit('{"v":'), value, F.lit(',"end":"'), end, F.lit('"}')), RAW_ENVELOPE, JSON_OPTIONS)
    entries = F.map_entries(outer)
    return (F.size(entries) == 2) & (F.try_element_at(entries, F.lit(2))["value"] == end)


def raw_envelope(value: Column) -> Column:
    """Map of outer key to raw entry text; null unless value is a strict JSON object."""
    return F.when(_is_whole(value), F.from_json(value, RAW_ENVELOPE, JSON_OPTIONS))


def _sound_entries(df: DataFrame, value: str, out: str) -> DataFrame:
    """Adds column ``out``: the envelope's entries with their quotes, or null unless every quote has symbol and price.

    The text is put into an array, before an object that names a hash of it. Only if the text is one
    whole JSON value is that object the second of two.
    """
    mark = F.xxhash64(value).cast("string")
    text = F.concat(F.lit("["), F.col(value), F.lit(',{"end":{"quote":{"symbol":"'), mark, F.lit('"}}}]'))
    df = df.withColumn(out, F.from_json(text, MARKED, JSON_OPTIONS))
    whole = (F.size(out) == 2) & (F.get(out, F.lit(1))["end"]["quote"]["symbol"] == mark)
    df = df.withColumn(out, F.when(whole, F.map_entries(F.get(out, F.lit(0)))))
    complete = lambda e: e["value"]["quote"]["symbol"].isNotNull() & e["value"]["quote"]["latestPrice"].isNotNull()
    return df.withColumn(out, F.when(F.forall(out, complete), F.col(out)))


def last_entries(entries: Column) -> Column:
    """Raw entries (array of key, value) with each repeated key reduced to its last entry.

    ``entries`` should be a column reference: it is read once per element.
    """
    return F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
            lambda later: later["key"] == e["key"],
        ),
    )


def decode_envelopes(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add column ``out``: the decoded entries of the envelope in column ``value``.

    ``out`` is array<struct<key, symbol, company_name, price, fault>>, one element
    per surviving entry, or null when the value is null or not a strict JSON
    object. ``fault`` names why an entry is dropped, or is null. Each step is
    its own projection, so a well-formed envelope is parsed once; only the
    others are parsed again, entry by entry, to name their faults.
    """
    tmp, text, sound, rest = (f"{out}_{part}" for part in ("raw", "text", "sound", "rest"))
    df = _sound_entries(df, value, sound)
    df = df.withColumn(rest, F.when(F.col(sound).isNull(), F.col(value)))
    df = df.withColumn(tmp, F.map_entries(raw_envelope(F.col(rest))))
    # An entry that is a text may hold an object's text; read as objects, such an envelope is void.
    # Where a key repeats, an earlier entry could be the text, so the last one is taken as it is.
    df = df.withColumn(
        text,
        F.from_json(rest, OBJECTS, JSON_OPTIONS).isNull()
        & (F.size(F.array_distinct(F.transform(tmp, lambda e: e["key"]))) == F.size(tmp)),
    )
    found = F.transform(last_entries(F.col(sound)), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("entry")))
    df = df.withColumn(
        tmp,
        F.when(F.col(sound).isNotNull(), found).otherwise(F.transform(
            last_entries(F.col(tmp)),
            lambda e: F.struct(
                e["key"].alias("key"),
                F.when(
                    ~F.col(text) & F.ltrim(e["value"]).startswith("{"), F.from_json(e["value"], ENTRY, JSON_OPTIONS)
                ).alias("entry"),
            ),
        )),
    )
    df = df.withColumn(
        tmp,
        F.transform(
            F.col(tmp),
            lambda x: F.struct(
                x["key"].alias("key"),
                x["entry"].isNull().alias("not_object"),
                x["entry"]["quote"].isNull().alias("no_quote"),
                x["entry"]["quote"]["symbol"].alias("symbol"),
                x["entry"]["quote"]["companyName"].alias("company_name"),
                x["entry"]["quote"]["latestPrice"].alias("price_text"),
            ),
        ),
    )
    df = df.withColumn(
        tmp,
        F.transform(
            F.col(tmp),
            lambda x: x.withField(
                "number", F.regexp_extract(x["price_text"], DECIMAL_TEXT, 1).try_cast("double")
            ),
        ),
    )
    df = df.withColumn(
        out,
        F.transform(
            F.col(tmp),
            lambda x: F.struct(
                x["key"].alias("key"),
                x["symbol"].alias("symbol"),
                x["company_name"].alias("company_name"),
                F.when(is_valid_price(x["number"]), x["number"]).alias("price"),
                F.when(x["not_object"], F.lit(ENTRY_NOT_OBJECT))
                .when(x["no_quote"], F.lit(NO_QUOTE))
                .when(x["symbol"].isNull(), F.lit(NO_SYMBOL))
                .when(x["price_text"].isNull(), F.lit(NO_PRICE))
                .when(~is_valid_price(x["number"]), F.lit(BAD_PRICE))
                .alias("fault"),
            ),
        ),
    )
    return df.drop(tmp, text, sound, rest)


def message_fault(value: Column, entries: Column) -> Column:
    """Why a message yields nothing at all, or null when it is well formed."""
    return (
        F.when(value.isNull(), F.lit(NULL_MESSAGE))
        .when(entries.isNull(), F.lit(NOT_AN_OBJECT))
        .when(
            F.exists(entries, lambda q: q["fault"] == F.lit(ENTRY_NOT_OBJECT)),
            F.lit(ENTRY_NOT_OBJECT),
        )
    )


def first_fault(value: Column, entries: Column) -> Column:
    """The first fault of a message: a whole-message fault, else its first dropped entry."""
    dropped = F.filter(entries, lambda q: q["fault"].isNotNull())
    return F.coalesce(message_fault(value, entries), F.try_element_at(dropped, F.lit(1))["fault"])


def encode_envelope(quotes: Column) -> Column:
    """JSON envelope text from array<struct<symbol, price>> with distinct symbols.

    Each entry is keyed by its symbol and holds ``{"quote": {"symbol", "latestPrice"}}``
    with the price as a JSON number.
    """
    entries = F.transform(
        quotes,
        lambda q: F.struct(
            q["symbol"].alias("key"),
            F.struct(
                F.struct(
                    q["symbol"].alias("symbol"), q["price"].alias("latestPrice")
                ).alias("quote")
            ).alias("value"),
        ),
    )
    return F.to_json(F.map_from_entries(entries))
