"""Replaces personal data with pseudonyms of the same format, in SQL expressions only.

Recognised: e-mail addresses, payment card numbers that pass their checksum,
phone numbers, IPv4 addresses, and dates from 1900 to 2079.  Each value goes
through a keyed Feistel network over its own alphabet: digits stay digits,
letters stay letters, cards keep a valid checksum, addresses and dates stay
valid.  The mapping is a permutation that depends on the key and the value
alone, so equal values stay linked across all documents and different ones
never merge, without any table of pseudonyms.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.session import table_path

# What a value looks like in text.  Checks that a pattern can't make follow in SQL.
EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,126}[A-Za-z]{2,}"  # names have at most 127 parts
DATE = r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?!\w|[./-]\d)"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
PHONE = (
    r"(?<![\w+(.-])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
    r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})(?!\w|[.-]\d)"
)
# A row of numbers long enough for a card; it ends before any other kind of value.
OTHERS = "|".join([EMAIL, DATE, ADDRESS, PHONE])
CARDS = rf"(?<![\w.-])(?=\d(?:[ -]?\d){{12}})\d++(?!\w)(?:[ -](?!{OTHERS})\d++(?!\w))*+"
ANY = f"{OTHERS}|{CARDS}"
# How cards are usually written, with the separator that may follow.
USUAL_CARD = r"^[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5})[ -]?$"

DATE_FORMATS = ["yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy"]
ROUNDS = 8


def _let(name: str, value: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it as ``name``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _shifted(text: str, by: str, key: str) -> str:
    """SQL: each letter or digit of ``text`` moved within its own alphabet by amounts that ``by`` determines."""
    code, amount = "ascii(substr({t}, j, 1))", "cast(conv(substr(h, 1 + (2 * j) % 60, 4), 16, 10) as int)"
    code = code.format(t=text)
    moved = " ".join(
        f"when c between {low} and {low + size - 1} then char({low} + (c - {low} + {amount}) % {size})"
        for low, size in ((48, 10), (97, 26), (65, 26))
    )
    each = _let("c", code, f"case {moved} else substr({text}, j, 1) end")
    letters = f"array_join(transform(slice(sequence(1, length({text}) + 1), 1, length({text})), j -> {each}), '')"
    return _let("h", f"sha2(concat('{key}', i, ':', {by}), 256)", letters)


def permuted(text: str, key: str) -> str:
    """SQL: a keyed permutation of strings that keeps length and kind of every character."""
    half = f"cast(length({text}) / 2 as int)"
    return (
        f"aggregate(sequence(1, {ROUNDS}),"
        f" named_struct('l', substr({text}, 1, {half}), 'r', substr({text}, {half} + 1)),"
        f" (s, i) -> if(i % 2 = 1, named_struct('l', {_shifted('s.l', 's.r', key)}, 'r', s.r),"
        f" named_struct('l', s.l, 'r', {_shifted('s.r', 's.l', key)})), s -> concat(s.l, s.r))"
    )


def permuted_number(number: str, bits: int, key: str) -> str:
    """SQL: a keyed permutation of the integers below 2^(2 * bits), at most 2^32."""
    size = 1 << bits
    draw = f"cast(conv(substr(sha2(concat('{key}', i, ':', s.r), 256), 1, 8), 16, 10) as bigint) % {size}"
    return (
        f"aggregate(sequence(1, {ROUNDS}),"
        f" named_struct('l', cast({number} as bigint) div {size}, 'r', cast({number} as bigint) % {size}),"
        f" (s, i) -> named_struct('l', s.r, 'r', s.l ^ ({draw})), s -> s.l * {size} + s.r)"
    )


def _checksum(digits: str) -> str:
    """SQL: the card checksum of ``digits``, doubling every second one from the right."""
    twice = f"cast(substr({digits}, -k, 1) as int) * (1 + (k + 1) % 2)"
    return f"aggregate(sequence(1, length({digits})), 0, (t, k) -> t + {twice} - if({twice} > 9, 9, 0))"


def _refilled(value: str, digits: str) -> str:
    """SQL: ``value`` with its digits replaced in order by ``digits``."""
    return (
        f"aggregate(sequence(1, length({value})), named_struct('t', '', 'n', 1), (f, p) ->"
        f" if(substr({value}, p, 1) between '0' and '9',"
        f" named_struct('t', concat(f.t, substr({digits}, f.n, 1)), 'n', f.n + 1),"
        f" named_struct('t', concat(f.t, substr({value}, p, 1)), 'n', f.n)), f -> f.t)"
    )


def _card_parts(row: str) -> str:
    """SQL: the row of numbers ``row`` cut into (text, card) parts, where ``card`` marks those that are a card.

    The whole row is one card if its checksum holds.  Otherwise cards begin and
    end at its separators: of overlapping readings that pass, one written in the
    usual way wins, then the first, then the longest.
    """
    digits = "regexp_replace({}, '[^0-9]', '')"
    passes = f"length(g) between 13 and 19 and if(length(g) between 13 and 19, {_checksum('g')}, 1) % 10 = 0"
    # slice() would copy the whole array each time
    joined = "array_join(transform(sequence({0}, {0} + {1} - 1), j -> element_at(numbers, j)), '')"
    reading = _let("x", joined.format("at", "size"), _let("g", digits.format("x"), (
        f"if({passes}, named_struct('usual', x rlike r'{USUAL_CARD}', 'digits', length(g), 'size', size), null)")))
    # a card has at most 19 numbers
    best = f"array_max(transform(sequence(1, least(19, size(numbers) - at + 1)), size -> {reading}))"
    card = "named_struct('text', {}, 'card', {})"
    taken = "y is not null and (y.usual or not exists(sequence(at, at + y.size - 1), j -> coalesce(element_at(found, j).usual, false)))"
    step = _let("y", "element_at(found, at)", (
        f"if({taken}, named_struct('next', at + y.size, 'parts', concat(e.parts, array({card.format(joined.format('at', 'y.size'), 'true')}))),"
        f" named_struct('next', at + 1, 'parts', concat(e.parts, array({card.format('element_at(numbers, at)', 'false')}))))"))
    none = "cast(array() as array<struct<text: string, card: boolean>>)"
    scan = (f"aggregate(sequence(1, size(numbers)), named_struct('next', 1, 'parts', {none}),"
            f" (e, at) -> if(at < e.next, e, {step}), e -> e.parts)")
    inner = _let("numbers", f"split({row}, '(?<=[ -])')", _let("found", f"transform(sequence(1, size(numbers)), at -> {best})", scan))
    return _let("g", digits.format(row), f"if({passes}, array({card.format(row, 'true')}), {inner})")


def pseudonym(value: str, key: str) -> str:
    """SQL: the pseudonym of one match of ``ANY``; what fails its check stays as it is."""
    name = f"substring_index({value}, '@', 1)"
    email = f"concat({permuted(name, key)}, '@', substring_index({value}, '@', -1))"

    octets = f"transform(split({value}, '[.]'), o -> cast(o as int))"
    whole = "aggregate(a, 0L, (t, o) -> t * 256 + o)"
    dotted = "concat_ws('.', n div 16777216, n div 65536 % 256, n div 256 % 256, n % 256)"
    address = _let("a", octets, f"if(array_max(a) > 255, {value}, {_let('n', permuted_number(whole, 16, key), dotted)})")

    day = "datediff(d, date'1900-01-01')"
    dates = ", ".join(
        _let("d", f"cast(try_to_timestamp({value}, '{f}') as date)",
             f"if({day} between 0 and 65535,"
             f" date_format(date_add(date'1900-01-01', cast({permuted_number(day, 8, key)} as int)), '{f}'), null)")
        for f in DATE_FORMATS
    )

    # cards keep their first digit and end in a new check digit
    inner = permuted("substr(g, 2, length(g) - 2)", key)
    check = f"cast((10 - {_checksum('concat(b, 0)')} % 10) % 10 as string)"
    new_card = _let("b", f"concat(substr(g, 1, 1), {inner})", _let("w", f"concat(b, {check})", _refilled("q.text", "w")))
    new_card = _let("g", "regexp_replace(q.text, '[^0-9]', '')", new_card)
    cards = f"array_join(transform({_card_parts(value)}, q -> if(q.card, {new_card}, q.text)), '')"
    # phones keep the country code and the first digits of area and exchange
    kept = "length(g) - 10"
    area, exchange = f"substr(g, 1, {kept} + 1)", f"substr(g, {kept} + 4, 1)"
    free = permuted(f"concat(substr(g, {kept} + 2, 2), substr(g, {kept} + 5))", key)
    ten = _let("u", free, f"concat({area}, substr(u, 1, 2), {exchange}, substr(u, 3))")
    short = f"concat(substr(g, 1, 2), {permuted('substr(g, 3)', key)})"
    phone = _let("w", f"if(length(g) >= 10, {ten}, {short})", _refilled(value, "w"))
    digits = f"regexp_replace({value}, '[^0-9]', '')"
    return (
        f"case when {value} like '%@%' then {email}"
        f" when {value} rlike r'^{ADDRESS}$' then {address}"
        f" when {value} rlike r'^{DATE}$' then coalesce({dates}, {value})"
        f" when {value} rlike r'^(?:{PHONE})$' then {_let('g', digits, phone)}"
        f" else {cards} end"
    )


def pseudonymised(text_col: str, key: str) -> Column:
    """The column's texts with every recognised value replaced; null stays null.

    The pieces between the values and the values' pseudonyms are joined again,
    so everything else stays as it is, byte for byte.
    """
    secret = sha256(key.encode()).hexdigest()
    text = f"`{text_col}`"
    return F.expr(
        f"if({text} rlike '[0-9@]', array_join(zip_with(split({text}, r'{ANY}', -1),"
        f" regexp_extract_all({text}, r'({ANY})', 1),"
        f" (p, m) -> concat(p, coalesce({pseudonym('m', secret)}, ''))), ''), {text})"
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; all rows and other columns stay as they are.

    Null and empty texts are unchanged, repeated rows get the same result, and
    values that fail their check (a card checksum, an octet above 255, 31
    February) are not touched.
    """
    return docs.withColumn(text_col, pseudonymised(text_col, key))


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str = "example key") -> DataFrame:
    """Every document with its personal data replaced, and whether anything was."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", F.col("text").alias("original"))
    new = docs.select("doc_id", "original", pseudonymised("original", key).alias("text"))
    return new.select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("original"))).alias("changed"))
