"""Synthetic labelled sentences for training the default PII model.

Every value is randomly generated from a template, so none comes from a real person. To train on
your own annotated texts, pass them to :func:`tillbook.llm.pii.fit_detector` instead.
"""

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession

from tillbook.files import HadoopFiles, literal_path
from tillbook.llm.pii_patterns import CONTEXT_KEYWORDS, NON_PII_KEYWORDS
from tillbook.workspace import create_scratch_folder

LABELLED_TEXTS_SCHEMA = (
    "text string, spans array<struct<start: int, end: int, kind: string>>"
)

# Template placeholders: # is a digit, % a non-zero digit, ^ a hex digit, ! an uppercase letter,
# & an integer from 0 to 255, ~ a word and ? the Luhn check digit.
_PII_TEMPLATES = {
    "email": [
        "~@~.com",
        "~.~##@~.~.org",
        "~é~@~.fr",
        "~@~ü~.de",
        "~ @ ~.net",
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~ at ~ dot com",
        "~ AT ~ DOT edu",
        "~[at]~[dot]~[dot]uk",
        "~@~ dot com",
    ],
    "ip": [
        "&.&.&.&",
        "&[.]&[.]&[.]&",
        "&.&.&[.]&",
        "2^^^:^^^:^^^^:^^:^^^^:^^^^:^^^:^^^^",
        "2^^^:^^^::^^^^:^^",
        "fe80::^^^:^^^^:^^^^:^^^^",
        "2^^^:^^^::^",
    ],
    # Include mistyped card numbers: they fail the Luhn check but still leak most of the digits.
    "card": [
        "4##############?",
        "5### #### #### ###?",
        "4###-####-####-###?",
        "4###.####.####.###?",
        "37## ###### ####?",
        "################",
        "%### #### #### ####",
    ],
    "phone": [
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "+1 (###) ###-####",
        "1-%##-###-####",
        "+%# ## #### ####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "0%##/#######",
        "(0%#) ########",
        "00%# %## ### ###",
        "0%### ######",
    ],
    "iban": [
        "DE## #### #### #### #### ##",
        "GB## !!!! #### #### #### ##",
        "!!" + "#" * 20,
    ],
    "ssn": ["%##-##-####"],
}

# Templates labelled as PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ["%##############", "%############"],
    "phone": ["%#########", "%## ### ###", "%##-####", "%#### #####"],
    "ssn": ["%########", "%## ## ####"],
}

# Templates labelled as non-PII only when preceded by a non-PII keyword.
_HARD_NEGATIVE_TEMPLATES = [
    "################",
    "%##-###-####",
    "%### #### #### ####",
    "%##-##-####",
]

_NON_PII_TEMPLATES = [
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "0%.0%.20##",
    "20##-1#-0% 1#:3#:0#",
    "1#:2#:5#",
    "19##-20##",
    "19## 19## 20## 20##",
    "(19##) %#-%##",
    "%.#",
    "%.#.#",
    "%.##.####.###",
    "0.####",
    "%##.##",
    "%#.######",
    "% ### ###",
    "%#.###.###",
    "%.9##.###.###",
    "%#,###.##",
    "+%#.#",
    "%##-%##",
    "%/%",
    "&.&.&.&.&.&",
    "978-#-##-######-#",
    "1############",
    "0.################",
    "%#-%#",
    "# ## # ## ### ##",
    "^" * 32,
    "^" * 40,
    "^^a##########b^^",
    "e################f^^",
    "^^^^^^^^-####-####-####-^^^^^^^^^^^^",
    "~@%.#.#",
    "~ @ %#",
    "~ @~",
    "~@~",
    "~ at ~ dot ~~~~",
]
_ENDINGS = ["", "", "", ".", ",", "!", ";", '"', ")"]
_CUE_CONNECTORS = [" ", ": ", " is ", " no. ", " number ", " me on "]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` sentences with :data:`LABELLED_TEXTS_SCHEMA`, deterministic per seed."""
    rng = random.Random(seed)
    path = f"{create_scratch_folder(spark)}/examples.json"
    HadoopFiles(spark).write_text(
        path, "\n".join(json.dumps(_generate_sentence(rng)) for _ in range(count))
    )
    return spark.read.schema(LABELLED_TEXTS_SCHEMA).json(literal_path(path))


def _generate_sentence(rng: random.Random) -> dict:
    roll = rng.random()
    if roll < 0.45:
        kind = rng.choice(
            ["email", "ip", "card", "card", "phone", "phone", "iban", "ssn"]
        )
        template = rng.choice(_PII_TEMPLATES[kind])
        keywords = rng.choice([CONTEXT_KEYWORDS[kind], None])
    elif roll < 0.63:
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        template = rng.choice(_AMBIGUOUS_TEMPLATES[kind])
        keywords = CONTEXT_KEYWORDS[kind]
        if rng.random() < 0.55:
            kind = None
            keywords = rng.choice([NON_PII_KEYWORDS, None, None])
    elif roll < 0.69:
        kind = None
        template = rng.choice(_HARD_NEGATIVE_TEMPLATES)
        keywords = NON_PII_KEYWORDS
    else:
        misleading_keywords = rng.choice(list(CONTEXT_KEYWORDS.values()))
        kind = None
        template = rng.choice(_NON_PII_TEMPLATES)
        keywords = rng.choice(
            [
                NON_PII_KEYWORDS,
                NON_PII_KEYWORDS,
                misleading_keywords,
                None,
                None,
                None,
                None,
            ]
        )

    prefix = "".join(
        f"{_word(rng)}{rng.choice(_ENDINGS)} " for _ in range(rng.randrange(6))
    )
    prefix += rng.choice(keywords) + rng.choice(_CUE_CONNECTORS) if keywords else ""
    value = _fill_template(template, rng)
    suffix = rng.choice(_ENDINGS) + "".join(
        f" {_word(rng)}" for _ in range(rng.randrange(4))
    )
    spans = (
        [{"start": len(prefix), "end": len(prefix + value), "kind": kind}]
        if kind
        else []
    )
    return {"text": prefix + value + suffix, "spans": spans}


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))


def _fill_template(template: str, rng: random.Random) -> str:
    placeholders = {
        "#": string.digits,
        "%": string.digits[1:],
        "^": string.hexdigits[:16],
        "!": string.ascii_uppercase,
        "&": range(256),
    }
    value = ""
    for char in template:
        if char == "?":
            value += _luhn_check_digit(value)
        else:
            value += (
                _word(rng)
                if char == "~"
                else str(rng.choice(placeholders.get(char, char)))
            )
    return value


def _luhn_check_digit(number: str) -> str:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    return str(-total % 10)
