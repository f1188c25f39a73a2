"""Generate labelled training examples for the tagger by injecting synthetic PII into passages.

Besides the standard formats, the examples cover formats that the regexes miss, such as obfuscated
addresses and national phone numbers, and hard negatives that resemble PII. All values are random.
"""

import random
import re

from barlake.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans

PASSAGE_LENGTH = 400

# Template placeholders: # is a digit, N a number up to 255, H a hex digit and W a word.
_PII_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.##@W#.W.org",
        "W.W@W.W.net",
        "W_W#@W-W.de",
        "W [at] W [dot] com",
        "W.W[at]W[dot]org",
        "W (at) W (dot) net",
        "W(at)W.com",
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "N.N.N.N", "N[.]N[.]N[.]N"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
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
        "0## #### ####",
    ),
}
_NON_PII_TEMPLATES = (
    "N",
    "####",
    "######",
    "########",
    "1#########",
    "1############",
    "#.#",
    "#.#########",
    "#.##############",
    "97#-#-##-######-#",
    "97#-#-###-#####-#",
    "20##, 20##, 20##",
    "v#.N.#",
    "20##-0#-##",
    "##.0#.20##",
    "##/0#/19##",
    "19##-20##",
    "(19##)",
    "[N]",
    "##:##:##",
    "$N,###.##",
    "N %",
    "N + N = N",
    "N, N, N",
    "@W",
    "W.com",
    "https://www.W.org/W/####",
    "at W",
    "(W W)",
    "[W]",
    "W-W",
    "W_W#",
    "W###",
    f'W = "{"H" * 40}"',
    "H" * 24,
)
_PREFIXES = ("", "", "", "", "", "(", "<", '"', "W: ", "W=")
_SUFFIXES = ("", "", "", "", "", ".", ",", ")", ">", '"', "!!", "***", "$$$", "&&&")


def labelled_passage(text: str, seed: int) -> tuple[str, list[Span]]:
    """Sample a passage, insert synthetic values between its words, and return it with its spans.

    PII already in the passage is labelled by the regexes. Card numbers are labelled by format
    alone, since a recurrent network cannot learn a check digit.
    """
    rng = random.Random(seed)
    start = rng.randrange(max(1, len(text) - PASSAGE_LENGTH))
    passage = text[start : start + PASSAGE_LENGTH]
    words = re.findall("[A-Za-z]{2,12}", passage) or ["name"]
    existing = find_pattern_spans(passage, check_cards=False)
    gaps = [gap.end() for gap in re.finditer(r"^|(?<=\D)\s(?=\D)", passage)]
    gaps = [
        gap
        for gap in gaps
        if not any(span.start <= gap < span.end for span in existing)
    ]
    insert_positions = sorted(rng.sample(gaps, min(len(gaps), rng.randrange(8))))

    result, spans, cursor = "", [], 0
    for position in [*insert_positions, None]:
        shift, limit = len(result) - cursor, (
            len(passage) if position is None else position
        )
        spans += (
            Span(a + shift, kind, b + shift)
            for a, kind, b in existing
            if cursor <= a < limit
        )
        result, cursor = result + passage[cursor:position], limit
        if position is not None:
            result += _fill_template(rng.choice(_PREFIXES), words, rng)
            kind = rng.choice([*PII_KINDS, "email", None, None, None])
            value = _fill_template(
                rng.choice(_PII_TEMPLATES[kind] if kind else _NON_PII_TEMPLATES),
                words,
                rng,
            )
            if kind:
                spans.append(
                    Span(len(result), PII_KINDS.index(kind), len(result) + len(value))
                )
            result += value + rng.choice(_SUFFIXES) + " "
    return result, spans


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    values = {"#": "0123456789", "N": range(256), "H": "0123456789abcdef", "W": words}
    return "".join(
        str(rng.choice(values[char])) if char in values else char for char in template
    )
