"""Light stemming: rule-based suffix stripping for each language, without a dictionary.

Follows Savoy, "Light stemming approaches for the French, Portuguese, German and Hungarian
languages" (SAC 2006): strip an inflectional suffix, then a common derivational suffix. The stem
must reach a minimum measure, the number of vowel-consonant sequences, as defined in Porter, "An
algorithm for suffix stripping" (1980). This prevents overstemming, such as "mother" to "moth".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusmill.functions.columns import as_column

MIN_STEM_LENGTH = 3
VOWELS = "aeiouyàâäáéèêëíîïóôöúùûüаеёиоуыэюя"

# Ordered (minimum measure, suffixes) steps per language. Each step applies the longest matching
# rule that leaves a stem with that measure, a vowel and the minimum length. Letters before a "|"
# must match but are not stripped.
SUFFIX_RULES = {
    "en": (
        (0, "ies ied ings ing ed ss|es s ss| us| is| gg|er mm|er nn|er pp|er"),
        (1, "fully ously ful ness"),
        (2, "ably ally ly able ible ous ward ment ation tion ize iz ity er"),
        (1, "ee e y i b|b d|d g|g m|m n|n p|p t|t"),
    ),
    "fr": (
        (0, "ions ons s x eux|"),
        (
            0,
            "amment ement ment ation tion euse eux eur ible able age ité aient ait ant ent"
            " ez er ir",
        ),
        (1, "ée é e"),
    ),
    "de": (
        (0, "weise wärts ieren iert test ern ten ft|en it|en em en er es te e"),
        (1, "schaft heit keit lich isch ung bar ig"),
    ),
    "es": (
        (0, "amos emos imos es s"),
        (
            0,
            "amente mente ación ción acion cion idad dad ando iendo aron ente ero oso osa ado ada"
            " ido ida ar er ir",
        ),
        (1, "a e o"),
    ),
    "ru": (
        (
            0,
            "ость ости ение ения ник ски ный ная ное ные ать ять ить ает ают ала али ами ями ого"
            " ому ый ий ая ое ые ов ев ам ах ой ом ем а я о е ы и у ю ь",
        ),
    ),
}

# Three-letter English verbs drop their "e" before a suffix: "used" and "using" stem to "use".
_SHORT_VERB_PATTERN = r"\A([aeiou][^aeiouy])(?:ed|ing)\z"


def stem(word: Column | str, lang: Column | str) -> Column:
    """Return the stem of a lowercase word. Words in unsupported languages are unchanged."""

    def extract_reversed_stem(lang_code: str) -> Column:
        normalized = (
            F.regexp_replace(word, _SHORT_VERB_PATTERN, "$1e")
            if lang_code == "en"
            else word
        )
        return F.regexp_extract(
            F.reverse(normalized),
            _build_reversed_stem_pattern(SUFFIX_RULES[lang_code]),
            1,
        )

    reversed_stems = [
        F.when(as_column(lang) == lang_code, extract_reversed_stem(lang_code))
        for lang_code in SUFFIX_RULES
    ]
    return F.coalesce(F.reverse(F.coalesce(*reversed_stems)), word)


def _build_reversed_stem_pattern(steps: tuple[tuple[int, str], ...]) -> str:
    """Build a regex that applies all steps to the reversed word in one pass, capturing the stem."""

    def build_rule_pattern(rule: str) -> str:
        suffix, _, context = rule[::-1].partition("|")
        return f"{suffix}(?={context})" if context else suffix

    def build_step_pattern(min_measure: int, rules: str) -> str:
        longest_first = sorted(
            rules.split(), key=lambda rule: -len(rule.replace("|", ""))
        )
        last_letters = "".join(sorted({rule.rstrip("|")[-1] for rule in longest_first}))
        alternatives = "|".join(map(build_rule_pattern, longest_first))
        measure_pattern = f"[{VOWELS}]*+(?:[^{VOWELS}]++[{VOWELS}]++){{{min_measure}}}"
        stem_condition = measure_pattern if min_measure else f"[^{VOWELS}]*+[{VOWELS}]"
        return f"(?:(?=[{last_letters}])(?:{alternatives})(?=.{{{MIN_STEM_LENGTH}}})(?={stem_condition}))?+"

    return rf"(?s)\A{''.join(build_step_pattern(*step) for step in steps)}(.*)"
