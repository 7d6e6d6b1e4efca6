"""Generate labelled PII training examples for an unannotated corpus.

Synthetic PII and hard negatives (non-PII values that resemble it) are embedded in corpus text.
All synthetic values are randomly generated and are not taken from real people.
"""

import random
import re
import string
from collections.abc import Sequence

from theftmart.llm.pii_patterns import Span, passes_luhn, find_pattern_spans

Example = tuple[str, list[Span]]

# Placeholders: # is a digit, ^ an uppercase letter, % a hex digit, & an uppercase letter or digit,
# and * any letter or digit. {word}, {Name}, {byte} and {number} are also filled at random. If a
# format has angle brackets, only the enclosed part is labelled as the entity.
FORMATS = {
    "email": [
        "{word}@{word}.com",
        "{word}.{word}@{word}.org",
        "{word}.##@{word}#.{word}.com",
        "{Name}_{word}##@{word}-{word}.net",
    ],
    "ip": ["{byte}.{byte}.{byte}.{byte}", "2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%"],
    "card": [
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
    ],
    "ssn": ["###-##-####"],
    "iban": [
        "^^## #### #### #### #### ##",
        "^^## ^^^^ #### #### #### ##",
        "^^" + "#" * 20,
    ],
    "secret": [
        "password=<" + "%" * 18 + ">",
        "password: <{word}##>",
        "Password: <" + "*" * 12 + ">",
        'token = "<' + "%" * 40 + '>"',
        "api_key=<" + "*" * 32 + ">",
        "secret: <" + "*" * 24 + ">",
        "AKIA" + "&" * 16,
        "ghp_" + "*" * 36,
    ],
    "person": [
        "Mr. <{Name} {Name}>",
        "Mr <{Name}>",
        "Mrs. <{Name} {Name}>",
        "Mrs <{Name}>",
        "Ms. <{Name} {Name}>",
        "Dr. <{Name} {Name}>",
        "Dr. <{Name}>",
        "name is <{Name} {Name}>",
        "Name: <{Name} {Name}>",
    ],
    "address": [
        "{number} {Name} Street",
        "{number} {Name} {Name} Street",
        "{number} {Name} Avenue",
        "{number} {Name} Road",
        "{number} {Name} Lane",
    ],
}
NON_PII_FORMATS = [
    "{number}",
    "{number} {Name}",
    "{number} {Name} {Name}",
    "{number} {Name} {Name} {Name}",
    "{number} {number} {number} {number}",
    "{number}, {number}, {number}",
    "({number})",
    "Version #.#",
    "#.##.#",
    "9##.{byte}.7##.{byte}",
    "$#,###.##",
    "#,###,###",
    "20##-0#-1#",
    "1#/0#/19##",
    "19##-20##",
    "1#:3#:0#",
    "ISBN 978-#-###-#####-#",
    "##########",
    "{word}#",
    "^#",
    "%%%%%%%",
    "commit " + "%" * 40,
    "%" * 32,
    "@{word}",
    "name is {word}",
    "name {word} {Name}",
    "{word} password {word}",
    "token {word} {word}",
    "key {Name}",
]

_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_DEFAULT_CONTEXT_WORDS = (
    "We wrote to them at home, and then the office sent a reply. Nobody came.".split()
)
_ENDINGS = ["", "", "", "", "", ".", ",", "!!", ")", ";", " |"]


def make_examples(texts: Sequence[str], num_examples: int) -> list[Example]:
    """Embed synthetic PII, hard negatives and the texts' pattern matches in snippets of the texts."""
    rng = random.Random(0)
    words = [
        word for text in texts for word in text.split() if _is_plain(word)
    ] + _DEFAULT_CONTEXT_WORDS
    alpha_words = [word.lower() for word in words if word.isalpha() and len(word) > 1]
    corpus_entities = [
        (kind, text[start:end])
        for text in texts
        for kind, start, end in find_pattern_spans(text)
    ]
    generators = {
        "{word}": lambda: rng.choice(alpha_words),
        "{Name}": lambda: rng.choice(alpha_words).capitalize(),
        "{byte}": lambda: str(rng.randrange(256)),
        "{number}": lambda: str(rng.randrange(10 ** rng.randint(1, 4))),
    }

    def fill_placeholder(match: re.Match) -> str:
        return (
            generators[match[0]]()
            if match[0] in generators
            else rng.choice(_ALPHABETS[match[0]])
        )

    def sample_labelled_value() -> tuple[str | None, str]:
        if corpus_entities and rng.random() < 0.05:
            return rng.choice(corpus_entities)
        kind = rng.choices([*FORMATS, None], [*map(len, FORMATS.values()), 30])[0]
        value = re.sub(
            r"[#^%&*]|\{\w+\}",
            fill_placeholder,
            rng.choice(FORMATS.get(kind, NON_PII_FORMATS)),
        )
        if kind != "card":
            return kind, value
        is_card = rng.random() < 0.6
        return kind if is_card else None, _with_check_digit(value, is_card)

    def sample_context(max_words: int) -> str:
        start_index = rng.randrange(len(words))
        return "".join(
            f"{word} "
            for word in words[start_index : start_index + rng.randint(0, max_words)]
        )

    examples = []
    for _ in range(num_examples):
        text, spans = sample_context(3), []
        for _ in range(rng.choice([1, 1, 2])):
            kind, value = sample_labelled_value()
            prefix, entity, suffix = (
                re.split("[<>]", value) if "<" in value else ("", value, "")
            )
            if kind:
                spans.append(
                    Span(kind, len(text + prefix), len(text + prefix + entity))
                )
            text += (
                f"{prefix}{entity}{suffix}{rng.choice(_ENDINGS)} {sample_context(3)}"
            )
        examples.append((text, spans))
    return examples


def _is_plain(word: str) -> bool:
    return len(word) < 40 and not re.search(r"[\d@]|^AKIA", word)


def _with_check_digit(number: str, valid: bool) -> str:
    """Set the last digit so that the number passes the Luhn check if ``valid`` and fails if not."""
    candidates = (number[:-1] + digit for digit in string.digits)
    return next(
        candidate
        for candidate in candidates
        if passes_luhn(re.sub("[ -]", "", candidate)) == valid
    )
