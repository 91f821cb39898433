"""Format-preserving pseudonymization of PII, implemented entirely in Spark SQL expressions.

Values are matched by regex, validated, and encrypted with a keyed permutation that preserves their format: a card
number maps to another number on the same network with a valid check digit, and a date to another valid date. The
mapping is deterministic across documents and runs and has no collisions, so it needs no lookup table or shuffle.
Slash-separated dates are parsed month first where possible and written back in the same format; the output is
ambiguous only if the input was. This is pseudonymization, not anonymization: value frequencies remain visible.

Null text stays null. Empty text, text without PII, and numbers that fail validation are returned unchanged. Long
texts are scanned without truncation. When patterns overlap, the leftmost match wins, with ties broken by the order
of `PII_TYPES`. Duplicate rows get identical results, and empty input gives empty output. The result is a single
column expression, so it cannot collide with existing column names.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.feistel import FeistelCipher, let, replace_matches

SECRET_CONFIG_KEY = "spark.shelfcast.pseudonyms.secret"

# Lowercase alphabets used to permute email address characters. Other scripts are permuted within their code page.
_ADDRESS_ALPHABETS = (
    digits,
    ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
# Permute a-f separately from the other letters so that hexadecimal credentials stay hexadecimal.
_CREDENTIAL_ALPHABETS = (digits, ascii_lowercase[:6], ascii_lowercase[6:])

# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    23: "AE|IL",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
}
# Lists of years, yyyyMMddHHmmss timestamps, Unix timestamps and ISBNs pass the Luhn check 10% of the time.
_CARD_FALSE_POSITIVE = (
    r"^(?:(?:19|20)\d\d[ -].*|(?:19|20)\d{12}|1\d{12}|1\d{18}|97[89]\d{10})$"
)
# One- and two-digit country calling codes are listed explicitly; all others have three digits.
_CALLING_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)

_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_MONTH, _SHORT_MONTH = (f"(?:{'|'.join(names)})" for names in (_MONTHS, _SHORT_MONTHS))
# Entries are (date format, regex, field order). For ambiguous input, the first format that gives a valid date wins.
_DATE_FORMATS = [
    ("yyyy-MM-dd", r"\d{4}-\d\d-\d\d", "ymd"),
    ("yyyy/MM/dd", r"\d{4}/\d\d/\d\d", "ymd"),
    ("dd.MM.yyyy", r"\d\d\.\d\d\.\d{4}", "dmy"),
    ("MM/dd/yyyy", r"\d\d/\d\d/\d{4}", "mdy"),
    ("dd/MM/yyyy", r"\d\d/\d\d/\d{4}", "dmy"),
    ("d.M.yyyy", r"\d\d?\.\d\d?\.\d{4}", "dmy"),
    ("M/d/yyyy", r"\d\d?/\d\d?/\d{4}", "mdy"),
    ("d/M/yyyy", r"\d\d?/\d\d?/\d{4}", "dmy"),
    ("d MMMM yyyy", rf"\d\d? {_MONTH} \d{{4}}", "dmy"),
    ("MMMM d, yyyy", rf"{_MONTH} \d\d?, \d{{4}}", "mdy"),
    ("d MMM yyyy", rf"\d\d? {_SHORT_MONTH} \d{{4}}", "dmy"),
    ("MMM d, yyyy", rf"{_SHORT_MONTH} \d\d?, \d{{4}}", "mdy"),
]
_YEARS = range(1900, 2100)


@dataclass(frozen=True)
class PiiType:
    """A PII type with its Java regex and a function that returns a match's pseudonym, or null if it is invalid."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _number(pattern: str) -> str:
    """Add boundary checks so that `pattern` does not match part of a longer word or decimal number."""
    return rf"(?<!\d\.)(?:{pattern})(?![0-9A-Za-z]|\.\d)"


def _make_infix_pseudonymizer(
    prefix_pattern: str,
    suffix_pattern: str,
    alphabets: Sequence[str],
    any_script: bool = False,
) -> Callable[[Column, FeistelCipher], Column]:
    """Return a pseudonymizer that preserves the matched prefix and suffix and permutes the characters in between."""

    def pseudonymize_infix(value: Column, cipher: FeistelCipher) -> Column:
        prefix, infix, suffix = (
            F.regexp_extract(
                value, f"^({prefix_pattern})(.*?)({suffix_pattern})$", group
            )
            for group in (1, 2, 3)
        )
        return F.concat(
            prefix,
            let(
                infix,
                lambda chars: cipher.permute_characters(chars, alphabets, any_script),
            ),
            suffix,
        )

    return pseudonymize_infix


def _luhn_check_digit(payload: Column) -> Column:
    reversed_digits = F.reverse(F.regexp_extract_all(payload, F.lit(r"\d"), 0)).cast(
        "array<int>"
    )
    weighted = F.transform(
        reversed_digits,
        lambda n, i: F.when((i % 2 == 0) & (n < 9), 2 * n % 9).otherwise(n),
    )
    return F.pmod(
        -F.aggregate(weighted, F.lit(0), lambda acc, n: acc + n), F.lit(10)
    ).cast("string")


def _is_valid_card(value: Column) -> Column:
    return ~value.rlike(_CARD_FALSE_POSITIVE) & value.endswith(
        _luhn_check_digit(F.left(value, F.length(value) - 1))
    )


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving the first two digits, which identify the network."""
    account = cipher.permute_characters(
        F.substring(value, 3, F.length(value) - 3), [digits]
    )
    pseudonym = let(
        F.concat(value.substr(1, 2), account),
        lambda payload: F.concat(payload, _luhn_check_digit(payload)),
    )
    return F.when(_is_valid_card(value), pseudonym)


def _split_match_values(match: Column) -> Column:
    """Split a match into an array of candidate values, usually just the match itself.

    In a run of five or more space-separated four-digit groups, a card number may start at any group. Such a run
    is split into valid card numbers, leftmost first, and the remaining individual groups.
    """

    def split_cards(groups: Column) -> Column:
        def candidate_at(index: Column) -> Column:
            return F.array_join(F.slice(groups, index + 1, 4), " ")

        def value_at(tag: Column, index: Column) -> Column:
            return F.when(tag == "C", candidate_at(index)).when(
                tag != "c", groups[index]
            )

        valid_flags = F.transform(
            groups,
            lambda _, i: F.when(_is_valid_card(candidate_at(i)), "y").otherwise("n"),
        )
        # Each valid start ("C") consumes the next three groups ("c"). A single regex pass keeps this linear.
        tags = F.split(
            F.regexp_replace(F.array_join(valid_flags, ""), "y...", "Cccc"), ""
        )
        return F.array_compact(F.transform(tags, value_at))

    return F.when(
        match.rlike(r"^\d{4}(?: \d{4}){4}"), let(F.split(match, " "), split_cards)
    ).otherwise(F.array(match))


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    country = value.substr(1, 2)
    account = F.substr(value, F.lit(5))

    def build_iban(account: Column) -> Column:
        characters = F.regexp_extract_all(
            F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
        )
        numbers = F.transform(
            characters, lambda character: F.conv(character, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    pseudonym = let(
        cipher.permute_characters(account, [digits, ascii_lowercase]), build_iban
    )
    return F.when(value == build_iban(account), pseudonym)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    return F.when(
        is_valid, let(cipher.permute(ranks, F.lit([898, 99, 9999])), format_ssn)
    )


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.").cast("array<int>")
    offsets = F.transform(
        octets, lambda n: F.when(n < 10, 0).when(n < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets, lambda n: F.when(n < 10, 10).when(n < 100, 90).otherwise(156)
    )
    ranks = let(
        radices,
        lambda bases: cipher.permute(
            F.zip_with(octets, offsets, lambda n, offset: n - offset), bases
        ),
    )
    new_octets = F.zip_with(
        ranks, offsets, lambda rank, offset: (rank + offset).cast("string")
    )
    return F.when(F.array_max(octets) <= 255, F.array_join(new_octets, "."))


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    def parse_part(part: Column) -> Column:
        return F.coalesce(
            part.try_cast("long"),
            F.array_position(F.lit(_SHORT_MONTHS), part.substr(1, 3)),
        )

    def try_make_date(year: Column, month: Column, day: Column) -> Column:
        return F.format_string("%04d-%02d-%02d", year, month, day).try_cast("date")

    def try_parse(
        parts: Column, date_format: str, pattern: str, field_order: str
    ) -> Column:
        date = try_make_date(*(parts[field_order.index(field)] for field in "ymd"))
        is_date = value.rlike(f"^{pattern}$") & F.year(date).between(
            _YEARS[0], _YEARS[-1]
        )
        return F.when(
            is_date, F.struct(date.alias("day"), F.lit(date_format).alias("layout"))
        )

    def permute_date(parsed: Column) -> Column:
        # Days 1-12 can be mistaken for months, so they are permuted separately from days 13-31.
        old_date = parsed["day"]
        is_ambiguous = F.day(old_date) <= 12
        first_day = F.when(is_ambiguous, 1).otherwise(13)
        n_days = F.when(is_ambiguous, 12).otherwise(19)

        def ranks_to_date(ranks: Column) -> Column:
            return try_make_date(
                ranks[0] + _YEARS[0], ranks[1] + 1, ranks[2] + first_day
            )

        ranks = F.array(
            F.year(old_date) - _YEARS[0],
            F.month(old_date) - 1,
            F.day(old_date) - first_day,
        )
        radices = F.array(F.lit(len(_YEARS)), F.lit(12), n_days)
        new_date = let(
            cipher.permute_among(
                ranks, radices, lambda candidate: ranks_to_date(candidate).isNotNull()
            ),
            ranks_to_date,
        )
        return F.when(
            parsed.isNotNull(),
            F.call_function("date_format", new_date, parsed["layout"]),
        )

    numbers = F.transform(F.split(value, r"\W+"), parse_part)
    return let(
        let(
            numbers,
            lambda parts: F.coalesce(
                *(try_parse(parts, *spec) for spec in _DATE_FORMATS)
            ),
        ),
        permute_date,
    )


_IN_NAME = r"\p{L}\p{M}\p{N}"
_TOP_DOMAIN = r"\p{L}[\p{L}\p{M}]{1,23}"
_EMAIL = rf"(?<![{_IN_NAME}])[{_IN_NAME}][{_IN_NAME}._%+-]{{0,255}}+@(?:[{_IN_NAME}-]{{1,63}}\.){{1,8}}{_TOP_DOMAIN}"
_CREDENTIAL_NAME = (
    r"""(?i:token|secret|password|api[_-]?key)["']? ?[=:] ?["']?(?=[\w+/-]{0,511}\d)"""
)
_CREDENTIAL_START = rf"{_CREDENTIAL_NAME}|AKIA(?=[0-9A-Z]{{16}})|gh[opsu]_|[sr]k_(?:live|test)_|xox[abp]-"
_CREDENTIAL = rf"(?:{_CREDENTIAL_START})[\w+/-]{{16,}}"
# Greedily match further four-digit groups, unless they start a date or a card number in another format.
_CARD_DIGIT_GROUPS = r"\d{4}(?: \d{4}){3}(?: \d{4}(?![-/]\d| \d{6} \d{5}))*"
_CARD = "|".join(
    [
        r"\d{13,19}",
        _CARD_DIGIT_GROUPS,
        r"\d{4}(?:-\d{4}){3}",
        r"\d{4} \d{6} \d{5}",
        r"\d{4}-\d{6}-\d{5}",
    ]
)
_DATE = "|".join(dict.fromkeys(pattern for _, pattern, _ in _DATE_FORMATS))
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)
_AREA_AND_EXCHANGE = r"\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-]|[2-9]\d\d \d{3}[ -]"
_NATIONAL_PHONE = rf"(?:{_CALLING_CODE}[ .-]?)?(?:{_AREA_AND_EXCHANGE})\d{{4}}"
# The digits after the trunk prefix 0, as in French and UK phone numbers.
_PHONE_AFTER_TRUNK_PREFIX = (
    r"[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|\d \d{4} \d{4}|\d\d \d{3} \d{4}|\d{3} \d{6})"
)
_INTERNATIONAL_PHONE = rf"{_CALLING_CODE}(?:\)?[ .-]?\(?\d){{7,12}}"
_PHONE = f"{_NATIONAL_PHONE}|{_INTERNATIONAL_PHONE}|0{_PHONE_AFTER_TRUNK_PREFIX}"
# Global and local IPv6 addresses, either with all eight groups or compressed with "::".
_IPV6_PREFIX = r"[23fF]\p{XDigit}{3}"
_IPV6_GROUP = r"(?::\p{XDigit}{1,4})"
_IPV6 = rf"(?<!\p{{XDigit}}:){_IPV6_PREFIX}(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}})(?!:\w)"

PII_TYPES = (
    PiiType(
        "email",
        _EMAIL,
        _make_infix_pseudonymizer(
            "", rf"\.{_TOP_DOMAIN}", _ADDRESS_ALPHABETS, any_script=True
        ),
    ),
    PiiType(
        "credential",
        _CREDENTIAL,
        _make_infix_pseudonymizer(_CREDENTIAL_START, "", _CREDENTIAL_ALPHABETS),
    ),
    PiiType("iban", _number(rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})"), _pseudonymize_iban),
    PiiType("card", _number(rf"(?=\d{{4}})(?:{_CARD})"), _pseudonymize_card),
    PiiType("ssn", _number(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiType(
        "ip_address", _number(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ip_address
    ),
    PiiType(
        "ipv6_address",
        _number(_IPV6),
        _make_infix_pseudonymizer(_IPV6_PREFIX, "", _CREDENTIAL_ALPHABETS),
    ),
    PiiType("date", rf"(?=[0-9A-Z])(?<!\d\.)(?:{_DATE})(?!\.?\d)", _pseudonymize_date),
    PiiType(
        "phone",
        _number(_PHONE),
        _make_infix_pseudonymizer(
            f"(?:{_CALLING_CODE}|0(?={_PHONE_AFTER_TRUNK_PREFIX}))?", "", [digits]
        ),
    ),
)
# Every PII match contains one of these, so texts without any can skip the full regex scan.
_PII_PREFILTER = r"[0-9@_:-]|AKIA"


def get_configured_secret(spark: SparkSession) -> str:
    """Return the secret configured under `SECRET_CONFIG_KEY`, or raise ValueError if it is not set."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        raise ValueError(
            f"Set {SECRET_CONFIG_KEY} to the secret that keys the pseudonyms"
        )
    return secret


def get_or_derive_secret(docs: DataFrame) -> str:
    """Return the configured secret, or log a warning and fall back to a digest of all texts in `docs`.

    Computing the digest requires the entire plaintext corpus. It is stable across reruns, but the pseudonyms cannot
    be joined with those of another corpus, and a small corpus of guessable texts is not protected.
    """
    if secret := docs.sparkSession.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    logging.getLogger(__name__).warning(
        "%s is not set; pseudonyms are keyed by this corpus alone", SECRET_CONFIG_KEY
    )
    digests_df = docs.select(F.sha2(F.col("text").cast("string"), 256).alias("digest"))
    chunks = (
        F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(28,0)")
        for start in (1, 16, 31, 46)
    )
    return repr(tuple(digests_df.agg(*map(F.sum, chunks)).first()))


def pseudonymize(
    text: Column, secret: str, kinds: Sequence[str] | None = None
) -> Column:
    """Return a struct of the pseudonymized `text` and its `pseudonyms` (kind, pseudonym) in order of appearance.

    `kinds` selects a subset of `PII_TYPES` by name and defaults to all. Keys derived from the secret are embedded in
    the query plan, so treat plans and event logs as being as sensitive as the secret itself.
    """
    selected_types = [
        pii_type for pii_type in PII_TYPES if kinds is None or pii_type.name in kinds
    ]
    if not secret or not selected_types or len(selected_types) < len(set(kinds or ())):
        raise ValueError(
            f"Give a secret, and kinds among {[pii_type.name for pii_type in PII_TYPES]}"
        )
    pattern = f"(?<![0-9A-Za-z])(?:{'|'.join(pii_type.pattern for pii_type in selected_types)})"

    def pseudonymize_value(value: Column) -> Column:
        def try_pii_type(pii_type: PiiType) -> Column:
            cipher = FeistelCipher(
                hashlib.sha256(f"{pii_type.name}|{secret}".encode()).hexdigest()
            )
            entry = F.struct(
                F.lit(pii_type.name).alias("kind"),
                pii_type.pseudonym(value, cipher).alias("pseudonym"),
            )
            return F.when(value.rlike(f"^(?:{pii_type.pattern})$"), entry)

        return F.struct(
            value.alias("old"),
            F.coalesce(*map(try_pii_type, selected_types)).alias("new"),
        )

    def join_values(values: Column) -> Column:
        return F.array_join(
            F.transform(
                values,
                lambda value: F.coalesce(value["new"]["pseudonym"], value["old"]),
            ),
            " ",
        )

    def apply_replacements(replacements: Column) -> Column:
        new_text = replace_matches(
            text, pattern, F.transform(replacements, join_values)
        )
        pseudonyms = F.filter(
            F.flatten(replacements)["new"], lambda entry: entry["pseudonym"].isNotNull()
        )
        return F.struct(new_text.alias("text"), pseudonyms.alias("pseudonyms"))

    unchanged = F.struct(text.alias("text"), F.array().alias("pseudonyms"))

    def build_result(matches: Column) -> Column:
        replacements = F.transform(
            matches,
            lambda match: F.transform(_split_match_values(match), pseudonymize_value),
        )
        return F.when(
            F.size(matches) > 0, let(replacements, apply_replacements)
        ).otherwise(unchanged)

    return let(
        F.when(
            text.rlike(_PII_PREFILTER), F.regexp_extract_all(text, F.lit(pattern), 0)
        ),
        build_result,
    )
