"""Sentiment rules for informal text: idioms, special negations, emoticons and emoji.

Each entry in :data:`LEXICON_ENTRIES` is scored as a single token under the standard rules, so "not
to die for" is a negated idiom. Entries in a user-supplied lexicon override these defaults.
"""

from pyspark.sql import Column
from pyspark.sql.functions import length, octet_length, regexp_replace, when

from stayscout.functions.tokens import Lexicon

# Default weights for negations and dampeners.
_NEGATION_FACTOR = -0.74
_DAMPING_INCREMENT = -0.293

# Idioms mapped to their valence scores.
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hidden gem": 2.8,
    "hit the spot": 2.4,
    "kiss of death": -1.5,
    "let down": -1.9,
    "never again": -2.6,
    "out of this world": 3.2,
    "rip off": -2.7,
    "second to none": 3.1,
    "the bomb": 3.0,
    "to die for": 3.0,
    "top notch": 3.0,
    "tourist trap": -2.2,
    "yeah right": -2.0,
}

# Phrases that modify the following words. Several look like negations but do not flip polarity.
MODIFIERS = {
    "a bit": ("damp", _DAMPING_INCREMENT),
    "just enough": ("damp", _DAMPING_INCREMENT),
    "kind of": ("damp", _DAMPING_INCREMENT),
    "sort of": ("damp", _DAMPING_INCREMENT),
    "never so": ("negate", 1.25),
    "never this": ("negate", 1.25),
    "at least": ("boost", 0.0),
    "no doubt": ("boost", 0.0),
    "not only": ("boost", 0.0),
    "very least": ("boost", 0.0),
    "without a doubt": ("boost", 0.0),
    "without doubt": ("boost", 0.0),
}

# Negation words, and stems that form negative contractions with "n't" or "nt".
NEGATING_WORDS = (
    "cannot despite least neither none nope nor nowhere rarely seldom".split()
)
NEGATED_STEMS = (
    "ai are ca could did do does had has have is must should was were wo would".split()
)

# Emoji by valence.
EMOJI_BY_VALENCE = {
    3.0: "😍🥰🤩❤💕💯",
    2.2: "😀😃😄😁😊😋👍👏👌🎉",
    1.4: "🙂😉😛😂😎",
    -1.2: "😕😒🙄",
    -2.1: "🙁☹😞😢😭👎💔",
    -3.0: "😠😡🤢🤮💩",
}

# Emoticon patterns, matched against a whole token, mapped to their equivalent emoji.
EMOTICONS = {
    r"[:=]-?\)+": "🙂",
    r"[:=]-?D+": "😀",
    r";-?\)+": "😉",
    r":-?[Pp]": "😛",
    r"[:=]-?\(+": "🙁",
    r":'-?\(+": "😢",
    r":-?[/\\]": "😕",
    r"<3+": "❤",
    r"</3": "💔",
}

# Typographic punctuation separates words. Skin tones and variation selectors carry no sentiment.
_SEPARATOR_PATTERN = r"[…“”«»–—\x{FE0F}\x{1F3FB}-\x{1F3FF}]"
_PICTOGRAPH_PATTERN = r"[\x{2600}-\x{27BF}\x{1F300}-\x{1FAFF}]"

_NEGATIONS = NEGATING_WORDS + [
    stem + suffix for stem in NEGATED_STEMS for suffix in ("n't", "nt")
]

LEXICON_ENTRIES: Lexicon = {
    **MODIFIERS,
    **{idiom: ("word", valence) for idiom, valence in IDIOMS.items()},
    **dict.fromkeys(_NEGATIONS, ("negate", _NEGATION_FACTOR)),
    **{
        emoji: ("word", valence)
        for valence, group in EMOJI_BY_VALENCE.items()
        for emoji in group
    },
}


def normalize_symbols(text: Column) -> Column:
    """Normalize apostrophes, replace typographic punctuation with spaces, and space-pad emoji."""
    normalized = regexp_replace(text, "’", "'")
    padded = regexp_replace(
        normalized, f"{_SEPARATOR_PATTERN}|({_PICTOGRAPH_PATTERN})", " $1 "
    )
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, text).otherwise(padded)
