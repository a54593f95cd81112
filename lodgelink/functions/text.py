"""Name and city cleaning as Spark column expressions.

Cleaning runs once per listing, before any pairing, and uses only built-in
functions so that it stays inside the JVM. The rules keep the linker's
historical behaviour, quirks included:

* Latin-1 supplement characters (U+0080..U+00FF) are deleted, not folded:
  ``Hôtel`` becomes ``Htel`` and a no-break space disappears.
* Everything other than ASCII letters and space becomes a space, the text is
  upper-cased, and the words below plus empty words are dropped.
* Each word of the listing's raw city is then used as a regular expression and
  every match in the name is replaced by one space. This is substring removal
  (``YORK`` eats part of ``YORKER``, ``.`` matches any character), and nothing
  is trimmed afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hotel-type words dropped from names, as upper-case whole words.
STOP_WORDS = (
    "HOTEL", "RESORT", "SPA", "CASA", "HOSTEL", "GUESTHOUSE", "ROOMS",
    "CLUB", "MOTEL", "HOUSE", "LODGE", "HTEL", "HOTELS",
)

# The Latin-1 supplement block, deleted from names and cities.
LATIN1_SUPPLEMENT = "[\\u0080-\\u00FF]"

# Characters with a meaning in a Java regular expression, other than '.', '^',
# '$' and '|', which never make a pattern invalid on their own.
_PATTERN_SPECIALS = "[\\[\\]{}*+?\\\\]"

_STOP_WORD_PATTERN = "\\b(?:" + "|".join(STOP_WORDS) + ")\\b"


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_latin1(c: Column | str) -> Column:
    """Delete every character from U+0080 to U+00FF; null stays null."""
    return F.regexp_replace(_text(c), LATIN1_SUPPLEMENT, "")


def ascii_words(c: Column | str) -> Column:
    """Turn every character but ASCII letters and space into a space, upper-case."""
    return F.upper(F.regexp_replace(_text(c), "[^a-zA-Z ]", " "))


def drop_stop_words(words: Column) -> Column:
    """Drop stop words and empty words from upper-case ASCII text.

    Equivalent to splitting on single spaces, filtering and rejoining with one
    space, but written as regular-expression replacements so it compiles into
    whole-stage code: the input holds only A-Z and spaces, so word boundaries
    are exactly the token boundaries.
    """
    no_stop = F.regexp_replace(words, _STOP_WORD_PATTERN, "")
    single = F.regexp_replace(no_stop, " {2,}", " ")
    return F.regexp_replace(single, "^ | $", "")


def remove_stop_words(name: Column | str) -> Column:
    """Latin-1 deletion, ASCII words, upper case, stop words removed; '' for null."""
    return drop_stop_words(ascii_words(strip_latin1(F.coalesce(_text(name), F.lit("")))))


def city_tokens(city: Column | str) -> Column:
    """Split a raw city on single spaces the way Java's ``String.split`` does.

    Trailing empty tokens are dropped, leading and inner ones kept; a city of
    only spaces has no tokens and an empty city has one empty token.
    """
    c = F.coalesce(_text(city), F.lit(""))
    return F.when(c.rlike("^ +$"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(c, " +$", ""), " ")
    )


def _valid_pattern(p: Column) -> Column:
    compiled = F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("matches"), p, F.lit("")
    )
    return ~p.rlike(_PATTERN_SPECIALS) | compiled.isNotNull()


def remove_city_tokens(name: Column, city: Column | str) -> Column:
    """Replace every match of each raw city word (as a regex) in ``name`` by a space.

    Parentheses are removed from each word and it is upper-cased first. A word
    that is not a valid regular expression leaves the name unchanged.
    """

    def step(acc: Column, word: Column) -> Column:
        pattern = F.upper(F.translate(word, "()", ""))
        return F.when(_valid_pattern(pattern), F.regexp_replace(acc, pattern, F.lit(" "))).otherwise(acc)

    return F.aggregate(city_tokens(city), name, step)


def clean_name(name: Column | str, city: Column | str) -> Column:
    """The cleaned hotel name compared by the linker; nulls read as ''."""
    return remove_city_tokens(remove_stop_words(name), city)


def clean_city(city: Column | str) -> Column:
    """The cleaned city: Latin-1 supplement deleted; null read as ''."""
    return strip_latin1(F.coalesce(_text(city), F.lit("")))


def word_array(text: Column) -> Column:
    """Non-empty space-separated words of cleaned text."""
    return F.filter(F.split(text, " "), lambda t: t != "")


def clean_name_token_mode(name: Column | str, city: Column | str) -> Column:
    """Whole-word city removal: drop name words equal to a cleaned city word.

    The city goes through the same Latin-1 deletion, ASCII folding and upper
    casing as the name, so accented cities match their accent-free names, and
    ``YORKER`` survives the city ``New York``.
    """
    name_words = word_array(remove_stop_words(name))
    city_words = word_array(ascii_words(strip_latin1(F.coalesce(_text(city), F.lit("")))))
    kept = F.filter(name_words, lambda t: ~F.array_contains(city_words, t))
    return F.array_join(kept, " ")


def geocode_key(name: Column, city: Column) -> Column:
    """Geocoder lookup key: cleaned name, a space, cleaned city, spaces as '+'."""
    return F.translate(F.concat(name, F.lit(" "), city), " ", "+")
