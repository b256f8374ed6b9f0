"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

Each value is permuted within its format by a Feistel network: its two halves
take turns in adding a keyed SHA-256 of the other. Equal values get equal
pseudonyms in every document, different ones stay different, and only the key
leads back. Card numbers keep a valid check digit, dates stay dates, phone
numbers keep their country code. All of it is SQL expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_CONF = "paylens.pseudonym.key"
ROUNDS = 8
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: What is replaced, by kind. Each pattern starts at the edge of a word or number, so long texts are read once.
FORMS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9/-])(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/(?:19|20)[0-9]{2})(?![0-9/-])",
    "phone": r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "tax_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Neighbouring groups of digits, 13 digits at least, up to a value of another form; card numbers are looked for inside.
FORMS["digits"] = rf"(?<![0-9])(?=[0-9](?:[ -]?[0-9]){{12}})[0-9]++(?:[ -](?!{'|'.join(FORMS.values())})[0-9]++)*+"
#: Lengths of card numbers, the most usual first.
CARD_LENGTHS = (16, 15, 14, 19, 13, 18, 17)
ANY_FORM = "|".join(FORMS.values())
#: The Gregorian calendar repeats after 146,097 days, which is 189 times 773.
CALENDAR_START, WEEKS, DAYS = "date'1800-01-01'", 189, 773
#: Three days in five are above 12, so that no date needs this many tries to reach one.
REPEATS = 64


def sql_text(value: str) -> str:
    """``value`` as an SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def keyed(values: str, key: str) -> str:
    """SQL for the first 16 hex digits of a keyed SHA-256 of comma-separated values."""
    return f"left(sha2(concat_ws('/', {key}, {values}), 256), 16)"


def feistel(left: str, right: str, left_size: str, right_size: str, key: str) -> str:
    """SQL for the permuted pair ``(a, b)`` of two numbers below the given sizes."""
    start = f"named_struct('a', bigint({left}), 'b', bigint({right}), 'm', bigint({left_size}), 'n', bigint({right_size}))"
    drawn = f"bigint(conv(left({keyed('r, s.b, s.m, s.n', key)}, 15), 16, 10))"
    mixed = f"pmod(s.a + pmod({drawn}, s.m), s.m)"
    return f"aggregate(sequence(1, {ROUNDS}), {start}, (s, r) -> named_struct('a', s.b, 'b', {mixed}, 'm', s.n, 'n', s.m))"


def permuted_digits(digits: str, key: str) -> str:
    """SQL for a keyed permutation of a digit string of any even or odd length up to 36."""
    half = f"int(length({digits}) / 2)"
    pair = feistel(f"substr({digits}, 1, {half})", f"substr({digits}, {half} + 1)", f"power(10, {half})", f"power(10, length({digits}) - {half})", key)
    return f"transform(array({pair}), p -> concat(lpad(p.a, {half}, '0'), lpad(p.b, length({digits}) - {half}, '0')))[0]"


def refilled(value: str, digits: str) -> str:
    """SQL for ``value`` with its digits replaced, in order, by those of ``digits``."""
    nth = f"length(regexp_replace(substr({value}, 1, i), '[^0-9]', ''))"
    return f"array_join(transform(sequence(1, length({value})), i -> if(substr({value}, i, 1) rlike '[0-9]', substr({digits}, {nth}, 1), substr({value}, i, 1))), '')"


def check_sum(digits: str) -> str:
    """SQL for the Luhn sum, modulo 10, of a digit string that lacks its check digit."""
    doubled = f"int(substr({digits}, length({digits}) + 1 - i, 1)) * if(i % 2 = 1, 2, 1)"
    return f"aggregate(sequence(1, length({digits})), 0, (t, i) -> t + int(({doubled}) / 10) + ({doubled}) % 10) % 10"


def bind(name: str, what: str, then: str) -> str:
    """SQL for ``then``, in which ``name`` stands for the value of ``what``."""
    return f"transform(array({what}), {name} -> {then})[0]"


def replaced_cards(value: str, key: str) -> str:
    """SQL for neighbouring groups of digits with the card numbers among them replaced, and how many there were.

    A card number is one or more whole groups with a valid check digit; a group of
    14 digits or more is a number of its own. Where two overlap, the more usual length counts.
    """
    group = sql_text("(?<![0-9])(?=((?:[ -]?[0-9]){1,20}))[0-9]+")
    form = "^(?:[0-9]{%d}|(?!.*[0-9]{14})[0-9](?:[ -]?[0-9]){%d})(?![0-9])"
    stretches = ", ".join(f"regexp_extract(ahead, {sql_text(form % (n, n - 1))}, 0)" for n in CARD_LENGTHS)
    valid = bind("d", "regexp_replace(c.card, '[^0-9]', '')", f"(int(right(d, 1)) + {check_sum('left(d, length(d) - 1)')}) % 10 = 0")
    ranked = f"transform(array({stretches}), (card, place) -> named_struct('card', card, 'place', place))"
    best = f"transform(regexp_extract_all({value}, {group}, 1), ahead -> get(filter({ranked}, c -> if(c.card = '', false, {valid})), 0))"

    last = f"pmod(int(right(d, 1)) + {check_sum('b')} - {check_sum('c')}, 10)"
    changed = bind("d", "regexp_replace(best[g].card, '[^0-9]', '')", bind("b", "left(d, length(d) - 1)", bind("c", permuted_digits("b", key), bind("e", f"concat(c, {last})", refilled("best[g].card", "e")))))
    size = "size(split(best[g].card, '[ -]'))"
    taken = f"g >= t.done and best[g] is not null and not exists(slice(best, g + 2, {size} - 1), x -> coalesce(x.place < best[g].place, false))"
    before = "array_join(slice(parts, t.done + 1, g - t.done), '')"
    longer = f"concat(t.out, array(concat({before}, regexp_extract(parts[g], '^[ -]?', 0), {changed})))"
    walk = f"""aggregate(sequence(0, size(parts) - 1), named_struct('done', 0, 'out', cast(array() as array<string>)),
        (t, g) -> if({taken}, named_struct('done', g + {size}, 'out', {longer}), t))"""
    whole = "named_struct('text', concat(array_join(w.out, ''), array_join(slice(parts, w.done + 1, size(parts)), '')), 'n', size(w.out))"
    return bind("parts", f"regexp_extract_all({value}, '[ -]?[0-9]+', 0)", bind("best", best, bind("w", walk, whole)))


def pseudonym(value: str, key: str) -> str:
    """SQL for ``text``, a value in one of the forms with its pseudonym put in, and ``n``, how many values that replaced.

    What isn't valid in its form stays and isn't counted. Dates with slashes are
    read day first, or month first where only that gives a date.
    """
    one = lambda text: f"named_struct('text', {text}, 'n', 1)"
    digits = f"regexp_replace({value}, '[^0-9]', '')"
    email = f"concat('u', {keyed(f'lower({value})', key)}, '@example.com')"
    octet = lambda i: f"int(split({value}, '[.]')[{i}])"
    pair = feistel(f"{octet(0)} * 256 + {octet(1)}", f"{octet(2)} * 256 + {octet(3)}", "65536", "65536", key)
    ip = bind("p", pair, "concat_ws('.', int(p.a / 256), p.a % 256, int(p.b / 256), p.b % 256)")

    def date(form: str, otherwise: str) -> str:
        days = feistel(f"int(n / {DAYS})", f"n % {DAYS}", str(WEEKS), str(DAYS), key)
        moved = bind("p", days, f"int(p.a * {DAYS} + p.b)")
        if form == "MM/dd/yyyy":
            # Only days above 12 are read month first, so the permutation is repeated until it gives one.
            moved = f"aggregate(sequence(1, {REPEATS}), -1, (n0, k) -> if(day(date_add({CALENDAR_START}, n0)) > 12 and n0 >= 0, n0, {bind('n', 'if(n0 < 0, n, n0)', moved)}))"
        day = f"datediff(date(try_to_timestamp({value}, '{form}')), {CALENDAR_START})"
        return bind("n", day, f"if(n is null, {otherwise}, {one(f"date_format(date_add({CALENDAR_START}, {moved}), '{form}')")})")

    unchanged = f"named_struct('text', {value}, 'n', 0)"
    kept = "length(d) - 10"
    phone = bind("d", digits, bind("e", f"concat(substr(d, 1, {kept}), {bind('f', f'substr(d, {kept} + 1)', permuted_digits('f', key))})", refilled(value, "e")))
    tax_id = bind("d", digits, bind("e", permuted_digits("d", key), refilled(value, "e")))
    return f"""case when {value} like '%@%' then {one(email)}
        when {value} rlike '^[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+$' then {one(ip)}
        when {value} rlike '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' then {date("yyyy-MM-dd", unchanged)}
        when {value} rlike '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$' then {date("dd/MM/yyyy", date("MM/dd/yyyy", unchanged))}
        when {value} rlike '^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$' then {one(tax_id)}
        when length({digits}) < 13 or {value} like '+%' then {one(phone)}
        else {replaced_cards(value, key)} end"""


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal values in ``text`` replaced, and their number as ``n_replaced``.

    A null text stays null and has none, as has an empty one; texts without such
    values stay as they are. Other columns are kept; one named ``n_replaced`` is replaced.
    """
    form = sql_text(ANY_FORM)
    found = documents.withColumn("_values", F.expr(f"if(text rlike {form}, regexp_extract_all(text, {form}, 0), array())"))
    between = f"split(text, {form}, -1)"
    changed = found.withColumn("_values", F.expr(f"transform(_values, v -> {pseudonym('v', sql_text(key))})"))
    joined = f"array_join(zip_with({between}, _values, (gap, v) -> concat(gap, coalesce(v.text, ''))), '')"
    counted = "bigint(aggregate(coalesce(_values, array()), 0, (n, v) -> n + v.n))"
    columns = {"text": F.expr(f"if(size(_values) > 0, {joined}, text)"), "n_replaced": F.expr(counted)}
    return changed.withColumns(columns).drop("_values")


def corpus_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced.

    The session setting ``paylens.pseudonym.key`` holds the key. Without it a new
    one is drawn, so pseudonyms link the documents of this run and no others.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pseudonymise(documents.select("doc_id", "text"), key=spark.conf.get(KEY_CONF, None) or secrets.token_hex(32))
