"""Training data augmentation for the tagger: synthetic PII in formats the patterns miss, and hard negatives."""

import re
import string
from random import Random

from costloom.llm.pii.patterns import Span

# Template placeholders: # is a digit, N a number up to 255, H a group of hex digits, X a long hex string, K a long
# uppercase alphanumeric key, and W a word. Other characters are literals. The kind None marks non-PII examples.
VARIANT_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W@W.org",
        "W##@W.W.net",
        "W_W@W-W.de",
        "W.##@W#.W.com",
        "W [at] W [dot] com",
        "W.W(at)W.org",
        "W[at]W.net",
        "W (at) W (dot) org",
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "N[.]N[.]N[.]N", "H:H:H:H:H:H:H:H", "2001:H:H::H:H"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    None: (
        "#",
        "N",
        "20##",
        "(19##)",
        "19##-20##",
        "######",
        "########",
        "#.#",
        "v#.##.#",
        "#.#.N",
        "20##-0#-1#",
        "1#.0#.20##",
        "1#/0#/20##",
        "1#:##:##",
        "$#,###.##",
        "#,###,###",
        "N, N, N",
        "+##%",
        "N + N = N",
        "@W",
        "W @ $#.##",
        "W.W.com",
        "https://W.org/W/####",
        "[W]",
        "(W)",
        "W_W.W",
        "X",
        "W=X",
        '"X"',
        "K",
    ),
}


def insert_synthetic_pii(
    text: str, spans: list[Span], rng: Random
) -> tuple[str, list[Span]]:
    """Insert one synthetic value at a word boundary outside existing spans, and return the updated text and spans."""
    kind = rng.choice([*VARIANT_TEMPLATES, None])
    words = [word for word in re.findall(r"[^\W\d_]+", text) if len(word) <= 12]
    value = "".join(
        _fill_placeholder(placeholder, words, rng)
        for placeholder in rng.choice(VARIANT_TEMPLATES[kind])
    )
    boundaries = [0, *(match.end() for match in re.finditer(r"\s", text))]
    offset = rng.choice(
        [
            pos
            for pos in boundaries
            if not any(span.start < pos < span.end for span in spans)
        ]
    )
    inserted = value + rng.choice((" ", " ", " ", ", ", ". ", ".\n", "\n"))
    shifted_spans = [
        (
            Span(span.kind, span.start + len(inserted), span.end + len(inserted))
            if span.start >= offset
            else span
        )
        for span in spans
    ]
    return text[:offset] + inserted + text[offset:], [
        *shifted_spans,
        Span(kind, offset, offset + len(value)),
    ]


def _fill_placeholder(placeholder: str, words: list[str], rng: Random) -> str:
    def generate_string(characters: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(characters, k=rng.randint(min_length, max_length)))

    match placeholder:
        case "#":
            return rng.choice(string.digits)
        case "N":
            return str(rng.randrange(rng.choice((10, 256, 256, 256))))
        case "H":
            return generate_string("0123456789abcdef", 2, 4)
        case "X":
            return generate_string("0123456789abcdef", 12, 40)
        case "K":
            return generate_string(string.ascii_uppercase + string.digits, 8, 24)
        case "W":
            return (
                rng.choice(words)
                if words and rng.random() < 0.5
                else generate_string(string.ascii_lowercase, 2, 9)
            )
    return placeholder
