"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, network addresses and dates are replaced by others of
the same format. The replacement is a keyed permutation of all values of the format (a
Feistel network over two unequal halves), so equal values stay equal in all
documents, different ones stay different, and only the holder of the key can link
them to the originals. Mail addresses become keyed digests. Everything runs as Spark
SQL expressions within one scan, without a shuffle.
"""

from __future__ import annotations

import functools
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 10

#: What may stand for a value, by kind. A value must not touch other letters or digits.
_FREE_BEFORE, _FREE_AFTER = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
PATTERNS = {
    "mail": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    # Country code, area, exchange, line; a few other signs may stand between them.
    "phone": r"\+[0-9]{1,3}[^\p{L}\p{N}\n]{1,6}[0-9]{3}[^\p{L}\p{N}\n]{1,6}[0-9]{3}[^\p{L}\p{N}\n]{1,6}[0-9]{4}",
    # 8 to 15 digits in any grouping; a date after the number is not a part of it.
    "world_phone": r"\+[0-9](?:[\p{Zs}\p{Pd}()./]{0,3}(?!(?<![0-9])[12][0-9]{3}-[01][0-9]-[0-3][0-9](?![0-9]))[0-9]){7,14}",
    "area_phone": r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}",
    "network": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "card": r"[0-9]{13,19}",
}

def _grouped(size: int) -> str:
    """Groups of `size` digits, 13 to 19 in all, the last perhaps shorter; not a part of a longer row of such groups."""
    least, most = -(-13 // size) - 1, -(-19 // size) - 1
    longer = rf"[ -][0-9]{{{size}}}(?![0-9]|-[0-9]{{2}}-[0-9]{{2}}(?![0-9]))"  # a date may follow
    return rf"(?<![0-9]{{{size}}}[ -])(?:[0-9]{{{size}}}[ -]){{{least},{most}}}[0-9]{{1,{size}}}(?![0-9]|{longer})"


#: Card numbers in groups: as 4-6-5 or 4-6-4, in two parts, or in groups of equal size.
PATTERNS["grouped_card"] = "|".join([r"[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}", r"[0-9]{6}[ -][0-9]{7,13}", *map(_grouped, (2, 3, 4, 5, 8))])

#: First digits and lengths of card numbers, which tell them from other numbers in a row.
ISSUED = ("^(4([0-9]{12}|[0-9]{15}|[0-9]{18})|2[2-7][0-9]{14}|3[47][0-9]{13}|3[0689][0-9]{12,17}|35[0-9]{14,17}"
          "|5[0-8][0-9]{11,17}|6[0-9]{12,18})$")

#: Country code of a phone number: the first group if it is short, else by the numbering plan.
_COUNTRY = "^[+](?:[0-9]{1,3}(?![0-9])|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"

#: The Gregorian calendar repeats after 400 years, which have 189 * 773 days. Dates stay within their 400 years.
CYCLE_START, DAY_HALVES, FIRST_YEAR = "2000-01-01", (189, 773), "0400"

#: Setting that holds the secret key of the pseudonyms.
KEY_SETTING = "spark.tablecheck.pseudonymKey"


def _any_pattern() -> str:
    return f"{_FREE_BEFORE}(?:{'|'.join(PATTERNS.values())}){_FREE_AFTER}"


def _permuted(left: str, right: str, left_size: str, right_size: str, key: str) -> str:
    """SQL of a struct (l, r): the pair of numbers below the sizes, permuted among all such pairs.

    Even rounds shift the left number by a keyed digest of the right one, odd rounds
    the right number by one of the left.
    """
    def shift(half: str) -> str:
        return f"cast(conv(substr(sha2(concat_ws('/', '{key}', i, s.{half}, {left_size}, {right_size}), 256), 1, 14), 16, 10) as bigint)"
    return f"""aggregate(sequence(1, {ROUNDS}), named_struct('l', cast({left} as bigint), 'r', cast({right} as bigint)),
        (s, i) -> if(i % 2 = 0,
                     named_struct('l', (s.l + {shift('r')}) % {left_size}, 'r', s.r),
                     named_struct('l', s.l, 'r', (s.r + {shift('l')}) % {right_size})))"""


def _permuted_digits(digits: str, key: str) -> str:
    """SQL: a string of 2 to 36 digits, permuted among the strings of its length."""
    half = f"(length({digits}) div 2)"
    left, right = f"left({digits}, {half})", f"substr({digits}, {half} + 1)"
    sizes = [f"cast(rpad('1', length({x}) + 1, '0') as bigint)" for x in (left, right)]
    return f"""transform(array({_permuted(left, right, *sizes, key)}), p ->
        concat(lpad(p.l, length({left}), '0'), lpad(p.r, length({right}), '0')))[0]"""


def _luhn_sum(digits: str) -> str:
    """SQL: the sum of card digits, every second one from the right doubled."""
    return f"""aggregate(sequence(1, length({digits})), 0, (s, i) -> s + if(i % 2 = 1,
        cast(substr({digits}, -i, 1) as int),
        cast(substr('0246813579', cast(substr({digits}, -i, 1) as int) + 1, 1) as int)))"""


def _in_format(digits: str, value: str) -> str:
    """SQL: `value` with its digits replaced in order by `digits`."""
    return f"""array_join(transform(sequence(1, length({value})), i -> if(substr({value}, i, 1) between '0' and '9',
        substr({digits}, length(regexp_replace(left({value}, i), '[^0-9]', '')), 1), substr({value}, i, 1))), '')"""


def _let(value: str, name: str, body: str) -> str:
    """SQL: `body`, in which `name` stands for `value`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _card(key: str) -> str:
    """SQL: the pseudonym of the card number v, or of all but its last group; v itself if neither is a valid number."""
    def valid(card: str) -> str:
        return _let(f"regexp_replace({card}, '[^0-9]', '')", "d",
                    f"if(length(d) > 12 and ({card} not rlike '[ -]' or d rlike '{ISSUED}'), {_luhn_sum('d')} % 10 = 0, false)")

    unchecked = _luhn_sum("concat(e, '0')")
    changed = _let("regexp_replace(c, '[^0-9]', '')", "d", _let(
        _permuted_digits("left(d, length(d) - 1)", key), "e", _in_format(f"concat(e, (10 - {unchecked} % 10) % 10)", "c")))
    shorter = _let("regexp_extract(v, '^(.*)[ -][0-9]+$', 1)", "h", f"if({valid('h')}, h, '')")
    return _let(f"if({valid('v')}, v, {shorter})", "c", f"if(c = '', v, concat({changed}, substr(v, length(c) + 1)))")


def _replaced(text: str, pattern: str, value: str) -> str:
    """SQL: `text` with `value`, an expression of v, for each match."""
    return f"""array_join(zip_with(split({text}, '{pattern}', -1), regexp_extract_all({text}, '{pattern}', 0),
        (b, v) -> concat(b, if(v is null, '', {value}))), '')"""


def _pseudonym(key: str) -> str:
    """SQL: the pseudonym of the value v; v itself if it fails the checks of its format."""
    phone = _let(f"regexp_extract(v, '{_COUNTRY}', 0)", "c", _let("substr(v, length(c) + 1)", "n", _let(
        _permuted_digits("regexp_replace(n, '[^0-9]', '')", key), "d", f"concat(c, {_in_format('d', 'n')})")))
    octets = "transform(split(v, '[.]'), o -> cast(o as int))"
    network = _let(octets, "o", f"if(array_max(o) > 255, v, {_let(_permuted('o[0] * 256 + o[1]', 'o[2] * 256 + o[3]', '65536', '65536', key), 'p', 'concat_ws(".", p.l div 256, p.l % 256, p.r div 256, p.r % 256)')})")
    a, b = DAY_HALVES
    days = f"datediff(to_date(try_to_timestamp(v, 'yyyy-MM-dd')), date'{CYCLE_START}')"
    moved = _let(_permuted(f"pmod(t, {a * b}) div {b}", f"pmod(t, {a * b}) % {b}", str(a), str(b), key), "p",
                 f"date_format(date_add(date'{CYCLE_START}', cast(t - pmod(t, {a * b}) + p.l * {b} + p.r as int)), 'yyyy-MM-dd')")
    date = _let(days, "t", f"if(t is null or v < '{FIRST_YEAR}', v, {moved})")
    mail = f"concat('u', left(sha2(concat_ws('/', '{key}', lower(v)), 256), 16), '@mail.invalid')"
    return f"""case when contains(v, '@') then {mail}
        when v rlike '^([+]|[(]|[0-9]{{3}}-[0-9]{{3}}-[0-9]{{4}}$)' then {phone}
        when contains(v, '.') then {network}
        when v rlike '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' then {date}
        else {_card(key)} end"""


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with a pseudonym in place of each value of personal data in `text`; other columns stay.

    Replaced are mail addresses, phone, card and network numbers and ISO dates. Phone
    numbers have a plus sign and 8 to 15 digits in any grouping, or ten digits as 3-3-4.
    Cards have 13 to 19 digits with a valid check digit, and get one. In groups, they must
    also begin like an issued card and stand in groups of equal size (two digits or more), as
    4-6-5, 4-6-4 or in two parts; rows of more such groups are tables and stay. Network
    numbers must be below 256; dates must exist and lie after the year 399. All other text
    stays as it is, also a missing or empty one. `key` is a secret of letters and digits.
    """
    if not key.isalnum():
        raise ValueError("the key must consist of letters and digits")
    pattern = _any_pattern().replace("\\", "\\\\")
    return docs.withColumn("text", F.expr(f"if(text rlike '{pattern}', {_replaced('text', pattern, _pseudonym(key))}, text)"))


@functools.cache
def _passing_key() -> str:
    return secrets.token_hex(16)


def configured_key(spark: SparkSession) -> str:
    """The key in the setting `KEY_SETTING`; without one a random key that is lost with this process."""
    return spark.conf.get(KEY_SETTING, None) or _passing_key()


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonymise(spark.read.parquet(f"{folder}/documents.parquet"), configured_key(spark))
