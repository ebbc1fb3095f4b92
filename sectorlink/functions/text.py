"""Text normalization: whitespace, case, accents and match keys."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from sectorlink.functions.logic import any_of

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# ASCII transliterations for Latin letters that have no combining accent to strip.
LETTER_TRANSLITERATIONS = {
    "ß": "ss",
    "ẞ": "SS",
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "ø": "o",
    "Ø": "O",
    "đ": "d",
    "Đ": "D",
    "ł": "l",
    "Ł": "L",
}

_SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?]\s)(?=\p{Lu})"
_SENTENCE_START_PATTERN = r"^[^\p{IsAlphabetic}\p{Nd}]*+.?"
_NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]+"

_DECOMPOSABLE_RANGE = range(0xC0, 0x2FA1E)

# Hangul syllables and their component jamo. The space is a placeholder for "no trailing consonant".
_HANGUL_SYLLABLE_RANGE = range(0xAC00, 0xD7A4)
_HANGUL_LEADS = "".join(map(chr, range(0x1100, 0x1113)))
_HANGUL_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_HANGUL_TAILS = " " + "".join(map(chr, range(0x11A8, 0x11C3)))


def trim_whitespace(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends. Spark's built-in ``trim`` strips only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are kept."""
    return F.nullif(text, F.lit(""))


def clean_cell(text: Column | str) -> Column:
    """Trim a spreadsheet cell, returning null if it is blank."""
    return empty_to_null(trim_whitespace(text))


def clean_field(text: Column | str) -> Column:
    """Trim a CSV field, returning null if it is blank or ``NA``."""
    return F.nullif(clean_cell(text), F.lit("NA"))


def remove_pattern(text: Column | str, pattern: str) -> Column:
    """Remove every match of a regular expression."""
    return F.regexp_replace(text, pattern, "")


def sentence_case(text: Column | str) -> Column:
    """Uppercase the first letter or digit of each sentence and lowercase everything else.

    A new sentence starts at an uppercase letter preceded by ``.``, ``!`` or ``?`` and one
    whitespace character, so an abbreviation followed by a lowercase letter is not a boundary.
    """
    first_char = F.substring(text, 1, 1)
    rest = F.substr(text, F.lit(2))
    # Fast path: most texts are a single sentence starting with a letter and need no splitting.
    has_terminator = any_of(F.contains(text, F.lit(terminator)) for terminator in ".!?")
    is_simple = F.rlike(first_char, F.lit(r"\p{L}")) & ~has_terminator
    by_sentence = F.array_join(
        F.transform(F.split(text, _SENTENCE_BOUNDARY_PATTERN), _capitalize), ""
    )
    return F.when(is_simple, F.concat(F.upper(first_char), F.lower(rest))).otherwise(
        by_sentence
    )


def _capitalize(sentence: Column) -> Column:
    prefix = F.regexp_extract(sentence, _SENTENCE_START_PATTERN, 0)
    return F.concat(F.upper(prefix), F.lower(F.substr(sentence, F.length(prefix) + 1)))


def strip_accents(text: Column | str) -> Column:
    """Apply NFD, drop combining marks and transliterate letters such as ``ß`` and ``ø``.

    Case and other characters are preserved. Composed and decomposed input give the same result.
    """
    return _to_base_letters(_decompose_hangul(text))


def slugify(text: Column | str) -> Column:
    """Build a match key of unaccented lowercase words joined by ``_``. The key may be empty."""
    slug = F.regexp_replace(
        F.lower(_to_base_letters(text)), _NON_ALPHANUMERIC_PATTERN, "_"
    )
    return F.btrim(slug, F.lit("_"))


def words(text: Column | str) -> Column:
    """Tokenize text into the words of its slug, preserving order and duplicates."""
    return F.array_remove(
        F.split(F.lower(_to_base_letters(text)), _NON_ALPHANUMERIC_PATTERN), ""
    )


def slugify_name(name: str) -> str:
    """Apply the ``slugify`` rules to a column name on the driver, at plan construction time."""
    unaccented = _strip_combining_marks(name).translate(
        str.maketrans(LETTER_TRANSLITERATIONS)
    )
    return re.sub(_NON_ALPHANUMERIC_PATTERN, "_", unaccented.lower()).strip("_")


def _strip_combining_marks(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )


@cache
def _base_letter_table() -> tuple[str, str]:
    """Map precomposed characters to their base letters, since Spark lacks Unicode normalization."""
    precomposed = filter(unicodedata.decomposition, map(chr, _DECOMPOSABLE_RANGE))
    pairs = ((letter, _strip_combining_marks(letter)) for letter in precomposed)
    base_letters = {
        letter: base for letter, base in pairs if len(base) == 1 and base != letter
    }
    single_char_map = {
        letter: replacement
        for letter, replacement in LETTER_TRANSLITERATIONS.items()
        if len(replacement) == 1
    }
    table = single_char_map | {
        letter: single_char_map.get(base, base) for letter, base in base_letters.items()
    }
    return "".join(table), "".join(table.values())


def _to_base_letters(text: Column | str) -> Column:
    unaccented = remove_pattern(F.translate(text, *_base_letter_table()), r"\p{M}")
    for letter, replacement in LETTER_TRANSLITERATIONS.items():
        if len(replacement) > 1:
            unaccented = F.replace(unaccented, F.lit(letter), F.lit(replacement))
    return unaccented


def _decompose_hangul(text: Column | str) -> Column:
    """Split Hangul syllables into jamo. No other characters decompose into multiple letters."""

    def to_jamo(char: Column) -> Column:
        index = F.ascii(char) - _HANGUL_SYLLABLE_RANGE.start
        n_tails = len(_HANGUL_TAILS)
        n_vowels = len(_HANGUL_VOWELS)
        lead = _letter_at(_HANGUL_LEADS, index / (n_tails * n_vowels))
        vowel = _letter_at(_HANGUL_VOWELS, index / n_tails % n_vowels)
        tail = F.rtrim(_letter_at(_HANGUL_TAILS, index % n_tails))
        is_syllable = index.between(0, len(_HANGUL_SYLLABLE_RANGE) - 1)
        return F.when(is_syllable, F.concat(lead, vowel, tail)).otherwise(char)

    has_syllable = F.rlike(
        text,
        F.lit(f"[{chr(_HANGUL_SYLLABLE_RANGE[0])}-{chr(_HANGUL_SYLLABLE_RANGE[-1])}]"),
    )
    decomposed = F.transform(F.regexp_extract_all(text, F.lit("(?s)."), 0), to_jamo)
    return F.coalesce(F.when(has_syllable, F.array_join(decomposed, "")), text)


def _letter_at(alphabet: str, index: Column) -> Column:
    return F.substr(F.lit(alphabet), index.cast("int") + 1, F.lit(1))
