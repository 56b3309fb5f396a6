"""Generate labelled examples for an unlabelled corpus by inserting synthetic values in its text."""

import random
import string
from typing import NamedTuple

from tablelearn.llm.pii.features import CONTEXT_KEYWORDS
from tablelearn.llm.pii.patterns import (
    KINDS,
    TRIGGER,
    Span,
    extract_digits,
    passes_luhn,
)


class _ValueFormat(NamedTuple):
    """Templates for one kind of value. Some are only identifiable after a context keyword."""

    kind: str
    templates: str
    needs_cue: bool = False


# Template placeholders: # is a digit, % a non-zero digit, ^ a number up to 255, & a hex digit, * a
# letter or digit, $ an uppercase letter or digit, ? a letter, < a lowercase letter, > an uppercase
# letter, ~ a word from the source text, and ! a Luhn check digit.
_JWT_TEMPLATE = f"eyJ{'*' * 33}.eyJ{'*' * 90}.{'*' * 43}"
_VALUE_FORMATS = [
    _ValueFormat(
        "email",
        "~@~.com|~.##@~#.~.org|~.~@~.de|~ [at] ~ [dot] com|~(at)~.fr|~_~ @ ~.net",
    ),
    _ValueFormat(
        "ip",
        "^.^.^.^|^[.]^[.]^[.]^|2&&&:&&&:&&&&::&&&|2&&&:&&&&:&&:&&&&:&&&:&&&&:&&&&:&&&&",
    ),
    _ValueFormat("card", "4##############!|5##############!|37############!"),
    _ValueFormat(
        "card",
        "4### #### #### ###!|5###.####.####.###!|4###/####/####/###!|37## ###### ####!",
    ),
    _ValueFormat("card", "4### #### #### ####|5###############", needs_cue=True),
    _ValueFormat("phone", "+1 (###) ###-####|(%##) ###-####|%##-###-####|%##.###.####"),
    _ValueFormat(
        "phone",
        "+%# ### #######|0% ## ## ## ##|0%## #######|0%## ### ####|00%# ## #######",
    ),
    _ValueFormat("phone", "%#########|%## ### ###|%##-####", needs_cue=True),
    _ValueFormat("national_id", "%##-##-####"),
    _ValueFormat("national_id", "%########|%## ## ####", needs_cue=True),
    _ValueFormat("secret", f"{'&' * 32}|{'&' * 40}|{'&' * 64}", needs_cue=True),
    _ValueFormat("secret", f"#{'*' * 19}|{'*' * 31}#|#{'*' * 39}", needs_cue=True),
    _ValueFormat("secret", f"AKIA#{'$' * 15}|ghp_#{'*' * 35}|sk-#{'*' * 47}"),
    _ValueFormat(
        "secret",
        f"{'?' * 12}|{'?' * 20}|{'?' * 40}|{'?' * 150}|{'*' * 9}#",
        needs_cue=True,
    ),
    _ValueFormat(
        "secret",
        f"{'<' * 20}|{'<' * 40}|{'<' * 150}|{'>' * 20}|{'>' * 40}",
        needs_cue=True,
    ),
    _ValueFormat(
        "secret",
        f"{'*' * 130}|{'*' * 342}==|{'&' * 256}|{_JWT_TEMPLATE}",
        needs_cue=True,
    ),
    _ValueFormat(
        "harmless",
        "|".join(
            f"{keyword} ~|{keyword} is ~"
            for keyword in CONTEXT_KEYWORDS["secret"].split()
        ),
    ),
    _ValueFormat("harmless", "~@2x.png|~@%.#.#|~@%.##|~-~@%.##.#"),
    _ValueFormat("harmless", "%.#.##.#|%.#.#.###|%#.#.^.^", needs_cue=True),
    _ValueFormat("harmless", "%.#.#.#.#.###|^.7##.^.9##|3##.^.^.^|1#:3#:2#|~::~"),
    _ValueFormat(
        "harmless", "################|%#################|1############|97###########"
    ),
    _ValueFormat(
        "harmless",
        "################|#### #### #### ####|20## 20## 20## 20##|####-####-####",
    ),
    _ValueFormat(
        "harmless",
        "20##-0%-1#|1#.0%.20##|0%/2#/19##|19##-20##|20##-1#-0% 1#:4#|(19##-20##)",
    ),
    _ValueFormat(
        "harmless",
        "% ### ###|%## ### ###|%#.###.###|%.##########|%####.##|%# %# %# %# %#",
    ),
    _ValueFormat(
        "harmless", "%#######|%########|%#########|978-#-###-#####-#|%####-####"
    ),
    _ValueFormat("harmless", "%##-###-####|%##-##-####|0%## #######", needs_cue=True),
    _ValueFormat(
        "harmless",
        f"{'&' * 32}|{'&' * 40}|{'&' * 64}|&&&&&&&&-&&&&-4&&&-&&&&-{'&' * 12}",
    ),
    _ValueFormat("harmless", "~-~-~-~-20##|~_~_~_~_v#|~/~/####/~/~|~~~~#"),
]
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": string.digits[1:],
    "^": [str(number) for number in range(256)],
    "&": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
    "$": string.ascii_uppercase + string.digits,
}
_FALLBACK_WORDS = "the of and for with from".split()
_PROSE_CHARACTERS = 400


def generate_example(source_text: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Return a short text containing one or two synthetic values, and its PII spans.

    Filler words are sampled from ``source_text``. Words that might be PII themselves are excluded,
    since they have no labels.
    """
    offset = rng.randrange(max(1, len(source_text) - _PROSE_CHARACTERS))
    excerpt = source_text[offset : offset + _PROSE_CHARACTERS].split()
    words = [word for word in excerpt if not TRIGGER.search(word)] or _FALLBACK_WORDS
    template_words = [
        word for word in words if word.isalpha() and len(word) < 16
    ] or _FALLBACK_WORDS
    text = " ".join(rng.choices(words, k=rng.randrange(6)))
    spans = []
    for value_format in rng.choices(_VALUE_FORMATS, k=rng.choice([1, 1, 1, 2])):
        prefix, suffix = _generate_context(value_format, rng)
        value = _fill_template(
            rng.choice(value_format.templates.split("|")), template_words, rng
        )
        if value_format.kind in KINDS:
            start = len(text) + len(prefix)
            spans.append(
                Span(start, KINDS.index(value_format.kind), start + len(value))
            )
        text += prefix + value + suffix
    return " ".join([text, *rng.choices(words, k=rng.randrange(6))]), spans


def _generate_context(
    value_format: _ValueFormat, rng: random.Random
) -> tuple[str, str]:
    """Return a random prefix and suffix to surround a value."""
    suffix = rng.choice(["", "", "", ".", ",", "!"])
    if not value_format.needs_cue and rng.random() < 0.65:
        return " ", suffix
    keyword = rng.choice(CONTEXT_KEYWORDS[value_format.kind].split())
    separator, quote = rng.choice(
        [(" ", ""), (": ", ""), (" is ", ""), ("=", ""), (" = ", '"')]
    )
    return f" {keyword}{separator}{quote}", quote + suffix


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    alphabets = _PLACEHOLDER_ALPHABETS | {"~": words}
    value = "".join(rng.choice(alphabets.get(symbol, symbol)) for symbol in template)
    if value.endswith("!"):
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(card for card in candidates if passes_luhn(extract_digits(card)))
    return value.upper() if "&" in template and rng.random() < 0.2 else value
