"""Synthetic training data for the PII model, used by default for corpora that have no annotations.

Each example is a generated sentence containing either a random PII value or a hard negative that resembles one.
"""

import json
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Placeholders: # = digit, N = digit from 2 to 9, O = octet (0-255), H = hex group, L = uppercase letter, W = word.
# Formats that are recognisable without context:
DISTINCTIVE_FORMATS = {
    "email": [
        "W.W@W.com",
        "W## @ W.org",
        "W [at] W [dot] net",
        "W(at)W.de",
        "W.W at W dot com",
        "W_W[at]W.co.uk",
    ],
    "ip": [
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "2001:H:H:H:H:H:H:H",
        "fe80::H:H:H:H",
        "2a02:H::H",
    ],
    "card": [
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
    ],
    "phone": [
        "(###) ###-####",
        "N##-###-####",
        "N##.###.####",
        "+1 (###) ###-####",
        "+N# ## #### ####",
        "0N ## ## ## ##",
    ],
    "ssn": ["###-##-####"],
    "iban": [
        "DE####################",
        "GB## LLLL #### #### #### ##",
        "FR## #### #### #### #### #### ###",
    ],
}
# Formats that count as PII only after a context keyword:
AMBIGUOUS_FORMATS = {
    "phone": ["N#########", "N## ### ####", "0## #### ####", "N##-####"],
    "ssn": ["#########", "### ## ####"],
}
HARD_NEGATIVE_FORMATS = [
    "20##-0#-1#",
    "1#.0#.20##",
    "19##-20##",
    "1#:##:##",
    "N ### ### ###",
    "## ## ## ##",
    "####.####",
    "N.#.#.####",
    "978-#-###-#####-#",
    "1############",
    "################",
    "19## 19## 20## 20##",
    "LL##LLLL########",
    "#######",
    "W at W.W",
    "W at W.com",
    "W@N.#.#",
    "W at W dot W",
    "H::H",
    "N.#.#.#.#",
    "20##-0#-1# 1#:##",
    "N##.###.###",
]
PII_PREFIXES = {
    "email": ["email", "write to", "contact:", "mail me:"],
    "ip": ["IP", "logged in from", "client address", "host"],
    "card": ["card", "Visa", "credit card number", "paid with"],
    "phone": ["call", "Phone:", "tel.", "my mobile is", "fax", "call me on"],
    "ssn": ["SSN", "social security number", "ssn:"],
    "iban": ["IBAN", "bank account", "transfer to"],
}
NON_PII_PREFIXES = [
    "order",
    "Invoice no.",
    "version",
    "ISBN",
    "serial number",
    "tracking id",
    "total:",
    "part",
    "build",
    "ref",
]
FILLER_WORDS = "the a of and we it is was for on that with new here please today see then about all more later".split()


def generate_training_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of (text, marked), where `marked` lists the PII spans as (start, stop, kind)."""
    rng = random.Random(seed)
    examples = json.dumps([_generate_example(rng) for _ in range(count)])
    schema = "array<struct<text string, marked array<struct<start int, stop int, kind string>>>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(examples), schema))
    )


def _generate_example(rng: random.Random) -> dict:
    draw = rng.random()
    formats = AMBIGUOUS_FORMATS if draw < 0.25 else DISTINCTIVE_FORMATS
    kind = rng.choice(list(formats))
    value = _with_check_digits(kind, _fill_template(rng.choice(formats[kind]), rng))
    pii_prefix = rng.choice(PII_PREFIXES[kind])
    non_pii_prefix = rng.choice(NON_PII_PREFIXES)
    prefix = rng.choice([pii_prefix, pii_prefix, non_pii_prefix, "", ""])
    is_pii = prefix == pii_prefix or (
        formats is DISTINCTIVE_FORMATS and (not prefix or kind in ("email", "iban"))
    )
    if draw > 0.65:
        value, prefix, is_pii = (
            _fill_template(rng.choice(HARD_NEGATIVE_FORMATS), rng),
            rng.choice([non_pii_prefix, "", ""]),
            False,
        )
    left_context = "".join(
        f"{word} "
        for word in [*rng.choices(FILLER_WORDS, k=rng.randrange(5)), prefix]
        if word
    )
    right_context = rng.choice(["", "", ".", ","]) + "".join(
        f" {word}" for word in rng.choices(FILLER_WORDS, k=3)
    )
    span = {
        "start": len(left_context),
        "stop": len(left_context) + len(value),
        "kind": kind,
    }
    return {
        "text": left_context + value + right_context,
        "marked": [span] if is_pii else [],
    }


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "N": lambda: str(rng.randrange(2, 10)),
        "O": lambda: str(rng.randrange(256)),
        "H": lambda: f"{rng.randrange(2**16):x}",
        "L": lambda: rng.choice(string.ascii_uppercase),
        "W": lambda: "".join(
            rng.choices(string.ascii_lowercase, k=rng.randrange(3, 10))
        ),
    }
    return re.sub("[#NOHLW]", lambda match: generators[match[0]](), template)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        digits = [int(digit) for digit in reversed(value[:-1]) if digit.isdigit()]
        luhn_sum = sum(digits[1::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[::2]
        )
        return f"{value[:-1]}{-luhn_sum % 10}"
    if kind == "iban":
        numeric_iban = int(
            "".join(
                str(int(char, 36))
                for char in f"{value[4:]}{value[:2]}00"
                if char != " "
            )
        )
        return f"{value[:2]}{98 - numeric_iban % 97:02}{value[4:]}"
    return value
