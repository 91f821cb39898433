"""Format-preserving keyed permutations of numbers and strings, as Spark SQL expressions."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 10
# The probability that cycle walking needs more steps than this is below 1e-40.
_MAX_CYCLE_WALK_STEPS = 40
_CODE_PAGE_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace successive matches of `pattern` in `text` with the elements of the `replacements` array."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda prefix, replacement: F.concat_ws("", prefix, replacement),
    )
    return F.array_join(segments, "")


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network over mixed-radix numbers, with keyed SHA-256 as its round function."""

    key: str = field(repr=False)

    def permute(self, digits: Column, radices: Column) -> Column:
        """Apply a keyed bijection to an array of digits. Each input and output digit is less than its radix.

        The even and odd positions form the two halves. Each round adds a hash of one half to the other.
        """

        def apply_round(state: Column, round_num: Column) -> Column:
            fixed_half = F.filter(state, lambda _, pos: pos % 2 != round_num % 2)
            seed = F.concat_ws(
                "|",
                F.lit(self.key),
                *(part.cast("string") for part in (round_num, radices, fixed_half)),
            )

            def shift_digit(digit: Column, pos: Column, digest: Column) -> Column:
                offset = F.conv(
                    F.sha2(F.concat(digest, pos.cast("string")), 256).substr(1, 15),
                    16,
                    10,
                ).cast("long")
                return F.when(
                    pos % 2 == round_num % 2, (digit + offset) % radices[pos]
                ).otherwise(digit)

            return let(
                F.sha2(seed, 256),
                lambda digest: F.transform(
                    state, lambda d, pos: shift_digit(d, pos, digest)
                ),
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(STEPS)), digits.cast("array<long>"), apply_round
        )

    def permute_among(
        self, digits: Column, radices: Column, is_member: Callable[[Column], Column]
    ) -> Column:
        """Permute within the subset defined by `is_member`, using cycle walking.

        The subset must cover at least 90% of the possible digit arrays.
        """

        def cycle_walk(state: Column, step: Column) -> Column:
            return F.when((step > 1) & is_member(state), state).otherwise(
                self.permute(state, radices)
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_MAX_CYCLE_WALK_STEPS)),
            digits.cast("array<long>"),
            cycle_walk,
        )

    def permute_characters(
        self, value: Column, alphabets: Sequence[str], any_script: bool = False
    ) -> Column:
        """Replace each character in `alphabets` with one of the same alphabet and case, leaving the rest unchanged.

        With `any_script`, all remaining letters, marks and digits are permuted within their `_code_page_alphabet`.
        Case and separators do not affect the permutation, so differently formatted versions of a value still match.
        """
        listed_chars = "".join(alphabets)
        pattern = (
            r"[\p{L}\p{M}\p{N}]"
            if any_script
            else f"[{re.escape(listed_chars + listed_chars.upper())}]"
        )

        def encode_char(char: Column, lower_char: Column) -> Column:
            def to_struct(alphabet: Column) -> Column:
                digit = F.position(lower_char, alphabet) - 1
                return F.struct(
                    alphabet.alias("alphabet"),
                    digit.alias("digit"),
                    (char != lower_char).alias("capital"),
                )

            listed_alphabet = F.get(
                F.filter(
                    F.lit(list(alphabets)),
                    lambda candidate: candidate.contains(lower_char),
                ),
                0,
            )
            return let(
                (
                    F.coalesce(
                        listed_alphabet, _code_page_alphabet(lower_char, listed_chars)
                    )
                    if any_script
                    else listed_alphabet
                ),
                to_struct,
            )

        def decode_char(encoded_char: Column, digit: Column) -> Column:
            char = encoded_char["alphabet"].substr(digit + 1, F.lit(1))
            return F.when(encoded_char["capital"], F.upper(char)).otherwise(char)

        def permute_and_decode(encoded_chars: Column) -> Column:
            radices = F.transform(
                encoded_chars["alphabet"], lambda alphabet: F.length(alphabet)
            )
            return F.zip_with(
                encoded_chars,
                let(radices, lambda bound: self.permute(encoded_chars["digit"], bound)),
                decode_char,
            )

        chars = F.regexp_extract_all(value, F.lit(pattern), 0)
        encoded_chars = F.transform(
            chars,
            lambda char: let(
                _to_lowercase(char), lambda lower_char: encode_char(char, lower_char)
            ),
        )
        return replace_matches(value, pattern, let(encoded_chars, permute_and_decode))


def _to_lowercase(char: Column) -> Column:
    """Lowercase a character only if uppercasing the result restores it."""
    lower = F.lower(char)
    return F.when(F.upper(lower) == char, lower).otherwise(char)


def _code_page_alphabet(lower_char: Column, excluded_chars: str) -> Column:
    """Return the characters of the same class as `lower_char` in its 128-code-point page, except `excluded_chars`.

    Unicode allocates scripts in contiguous blocks, so these characters usually belong to the same script.
    """

    def classify_char(char: Column) -> Column:
        has_uppercase = (F.upper(char) != char) & (_to_lowercase(F.upper(char)) == char)
        category_flags = (char.rlike(rf"\p{{{category}}}") for category in "LMN")
        return F.array(_to_lowercase(char) == char, has_uppercase, *category_flags)

    def filter_page_by_class(char_class: Column) -> Column:
        page_start = F.ascii(lower_char) - F.ascii(lower_char) % _CODE_PAGE_SIZE
        code_points = F.sequence(page_start, page_start + _CODE_PAGE_SIZE - 1)
        page_chars = F.transform(
            code_points,
            lambda code_point: F.decode(
                F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32"
            ),
        )
        return F.filter(
            page_chars,
            lambda char: (classify_char(char) == char_class)
            & ~F.lit(excluded_chars).contains(char),
        )

    return F.array_join(let(classify_char(lower_char), filter_page_by_class), "")
