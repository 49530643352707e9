"""Convert text into typed tokens, and tokens into templates with placeholders.

A token is one integer: a case-insensitive hash of its text, with its type in the two lowest bits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    rtrim,
    shiftleft,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

WORD, NUMBER, UNIT, NAME = range(4)
PLACEHOLDERS = (NUMBER, UNIT, NAME)

# A run of letters, one ideograph or kana, a number like 1,250.5 or 3/4, or a percent/currency sign.
_TOKEN_PATTERN = (
    r"[a-z[\p{L}\p{M}&&[^\x{3040}-\x{9FFF}]]]+|[\x{3040}-\x{9FFF}]"
    r"|[0-9]+(?:[.,:/][0-9]+){0,8}|[%\p{Sc}]"
)

_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".upper().split()

# Units of length, mass, volume, time and money, grouped by whether they take a plural "s".
_COUNTABLE_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    hectare milligram gram kilogram kilo ounce pound lb ton tonne milliliter millilitre liter litre
    cup pint quart gallon second minute hour day week month year cent dollar euro peso rupee degree
    watt volt joule
""".upper().split()
_OTHER_UNITS = """
    mm cm m km inch inches foot feet ft mg g kg oz ml l sec min hr mph kph yen percent % $ € £ ¥
""".upper().split()
_UNITS = [*_COUNTABLE_UNITS, *(f"{unit}S" for unit in _COUNTABLE_UNITS), *_OTHER_UNITS]
_IRREGULAR_PLURALS = {"INCHES": "INCH", "FEET": "FOOT"}

# Words that are capitalised because they start a sentence, not because they are names.
_SENTENCE_STARTERS = """
    a after all also an and as assume at before both but by calculate compute consider determine
    during each every explain find finally first for from given he her his how however i if in it
    its last later let next now of on she since so solve suppose that the their then there these
    they this those to today tomorrow we what when where which while who why with write yesterday
    you
""".upper().split()


def extract_raw_tokens(text: Column) -> Column:
    """Extract words, numbers, and percent and currency signs; other characters are delimiters."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def tokens(raw_tokens: Column) -> Column:
    """Encode the output of :func:`extract_raw_tokens` as typed tokens, singularising units.

    Text is compared in upper case, which unlike lower case also makes ``ß`` and ``SS`` equal.
    """

    def encode(text: Column, token_type: int) -> Column:
        return shiftleft(xxhash64(text), 2).bitwiseOR(token_type)

    def singularise(unit: Column) -> Column:
        irregular = (
            when(unit == plural, singular)
            for plural, singular in _IRREGULAR_PLURALS.items()
        )
        return coalesce(*irregular, rtrim(unit, lit("S")))

    def to_typed_token(word: Column, upper: Column) -> Column:
        is_capitalised = upper.startswith(substring(word, 1, 1)) & (word != upper)
        return (
            when(
                upper.between("0", ":") | upper.isin(_NUMBER_WORDS),
                encode(upper, NUMBER),
            )
            .when(upper.isin(_UNITS), encode(singularise(upper), UNIT))
            .when(is_capitalised & ~upper.isin(_SENTENCE_STARTERS), encode(upper, NAME))
            .otherwise(encode(upper, WORD))
        )

    return zip_with(
        raw_tokens, transform(raw_tokens, lambda word: F.upper(word)), to_typed_token
    )


def value(token: Column) -> Column:
    """Return the token's text hash without its type bits."""
    return shiftright(token, 2)


def mask_token(token: Column, max_type: Column) -> Column:
    """Return the token's placeholder for types ``NUMBER`` to ``max_type``, otherwise its value."""
    token_type = token.bitwiseAND(3)
    return when(token_type.between(NUMBER, max_type), token_type).otherwise(
        value(token)
    )
