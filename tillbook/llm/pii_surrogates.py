"""Generate synthetic labelled examples for training the PII tagger without real personal data.

Each example mixes random words with synthetic PII, in standard and non-standard formats, and with
hard negatives such as dates, prices, version numbers and hashes.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from tillbook.llm.pii_rules import PII_KINDS, Span, luhn_remainder

# Template placeholders: # is a digit, ~ a hexadecimal digit, W a word, U a username, T a domain
# suffix, and B an octet (0-255).
PII_TEMPLATES = {
    "email": (
        *("U@W.T", "U@W#.W.T", "U@W.W.T", "U@W-W.T", "U @ W.T"),
        *(
            "U [at] W [dot] T",
            "U[at]W[dot]T",
            "U (at) W (dot) T",
            "U(at)W.T",
            "U [at] W.T",
        ),
    ),
    "ip": (
        *("B.B.B.B", "B.B.B.B", "B.B.B.B", "B[.]B[.]B[.]B"),
        *(
            "2###:~~~:~~~~:~:~~~~:~~~~:~~~:~~~~",
            "2###:~~~::~~~~:~~~:~~~~",
            "fe80::~~~~:~~~~",
        ),
    ),
    "card": (
        *("################", "################", "###############"),
        *("#### #### #### ####", "####-####-####-####", "#### ###### #####"),
    ),
    "phone": (
        *(
            "+# (###) ###-####",
            "+# (###) ###-####",
            "+#-###-###-####",
            "+## ## #### ####",
        ),
        *("+###########", "+## (0)## #######", "+## # ## ## ## ##"),
        *(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0## #### ####",
        ),
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "########",
        "#.#",
        "#.#.",
        "#.##.#",
        "v#.#.#",
        "##%",
    ),
    *(
        "20##-##-##",
        "##/##/####",
        "##.##.20##",
        "##:##",
        "##:##:##",
        "19##-20##",
        "(####)",
        "(##)",
    ),
    *(
        "$#,###.##",
        "#,###,###",
        "### ###",
        "+##",
        "+#.#",
        "-##.######",
        "###-###",
        "[##]",
        "W#",
    ),
    *(
        "W.T",
        "www.W.T",
        "https://W.T/W/####",
        "@W",
        "@",
        "W.W()",
        "W::W",
        "[W]",
        "(W)",
        "W_W",
    ),
    *(
        "~~~~~~~",
        "~" * 32,
        'W = "' + "~" * 40 + '"',
        "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    ),
    *("at", "dot", "|", "-", "&"),
)
USERNAME_TEMPLATES = ("W", "W.W", "W.##", "W.#", "W_W", "W##", "W-W", "W+W")
DOMAIN_SUFFIXES = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")
LETTERS = string.ascii_lowercase + "aeioutnrshé"
SEPARATORS = (*[" "] * 16, ", ", ", ", ". ", ". ", ".\n", "\n", ": ", "; ", "? ")
BRACKETS = ("()", "<>", '""', "''")


def generate_synthetic_examples(
    count: int, length: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` texts shorter than ``length`` characters, each with its PII spans."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = "", []
        while True:
            kind = rng.choice(PII_KINDS) if rng.random() < 0.2 else None
            value = _generate_value(kind, rng)
            prefix, suffix = rng.choice(BRACKETS) if rng.random() < 0.05 else ("", "")
            if len(text + prefix + value) >= length:
                break
            text += prefix + value
            if kind:
                spans.append(Span(kind, len(text) - len(value), len(text)))
            if rng.random() < 0.08:
                suffix += rng.choice("!#$%&*") * rng.randint(1, 3)
            text += suffix + rng.choice(SEPARATORS)
        yield text[: length - 1].rstrip(), spans


def _generate_value(kind: str | None, rng: random.Random) -> str:
    if kind:
        value = _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
    else:
        value = _fill_template(
            rng.choice(HARD_NEGATIVE_TEMPLATES) if rng.random() < 0.25 else "W", rng
        )
    if kind == "card":
        value = value[:-1] + str(
            -luhn_remainder(re.sub(r"\D", "", value[:-1]) + "0") % 10
        )
    return rng.choices((value, value.capitalize(), value.upper()), (16, 3, 1))[0]


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        match char:
            case "#":
                return rng.choice(string.digits)
            case "~":
                return rng.choice("0123456789abcdef")
            case "W":
                return "".join(
                    rng.choices(LETTERS, k=rng.randint(1, rng.choice((5, 9, 15))))
                )
            case "U":
                return _fill_template(rng.choice(USERNAME_TEMPLATES), rng)
            case "T":
                return rng.choice(DOMAIN_SUFFIXES)
            case "B":
                return str(rng.randrange(rng.choice((10, 256, 256, 256))))
        return char

    return "".join(map(expand_placeholder, template))
