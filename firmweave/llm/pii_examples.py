"""A small labelled dataset for bootstrapping a PII tagger. All names, numbers and secrets are synthetic.

The tagger uses only word shapes and cue words, so random letters can stand in for prose in any language.
Add your own rows with the same schema to train it on other formats or PII kinds.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from firmweave.llm.word_shapes import CUE_WORDS
from firmweave.sources.literals import literal_frame

# Template syntax: # is a digit, ^ an uppercase letter, * either, ~ a capitalised word, % a random key,
# & a checksum and ` a password. {a|b} picks one alternative, and angle brackets mark the PII span.
PII_TEMPLATES = {
    "name": (
        "{Mr.|Mrs.|Ms.|Miss|Dr.|Prof.|Mr|Dr|Herr|Frau|Madame|Monsieur|Mme|Sr.|Sra.} <{~|~ ~|~ ~}>{,| said| and|.}",
        "{my name is|Name:|name:|signed by|Regards,|Author:|Attn:|nom:|Nombre:} <{~ ~|~ ~|~ ^. ~}>{,| and|.|}",
    ),
    "address": (
        "{at |to |}<{#|##|###|####} {~|~ ~} {Street|Road|Avenue|Lane|Drive|Blvd|St|Rd|Ave}>",
        "<{#|##|###} {rue|Rue} {~|~ ~}>,",
        "<{Calle|Avenida|Rua} {~|~ ~}{,|} {#|##|###}>",
        "<~ {Strasse|Weg|Platz} {#|##}>",
    ),
    "telephone": (
        "{|||call |Phone: |Tel. |fax }<{(###) ###-####|###-###-####|###.###.####|(##) #####-####|+# (###) ###-####}>",
        "{call|Phone:|phone|Tel.|Tel:|Fax:|mobile} <{### ### ####|## ## ## ## ##|#### #######|###-####|##########}>",
    ),
    "account": (
        "{|||card |Account: |account number }<{################|#### #### #### ####|####-####-####-####}>",
        "{|SSN |SSN: |CPF }<{###-##-####|###.###.###-##}>",
        "{IBAN|IBAN:|Konto|account} <{^^####################|^^## #### #### #### #### ##}>",
        "{passport|Passport no.|account} <{^########|#########}>",
    ),
    "secret": (
        '{token|TOKEN|api_key|API_KEY|apikey|secret|SECRET|key}{ = |=|: }"<%>"',
        "{token: |token=|api_key=|API key: |secret = |Bearer }<{%|%|sk_%|sk-%}>",
        "{password|Password|PASSWORD|pwd}{: |=| = }<{`|%}>",
        '{password|PASSWORD|passwd}{ = |=|: }"<{`|%}>"',
        "<^^^^*******#********>",
        "{|key |id=}<^^**#*******************>",
    ),
    "birthdate": (
        "{born|born on|Born:|DOB:|date of birth:|geboren am} <{####-##-##|##/##/####|##.##.####|## ~ ####}>",
    ),
}
# Hard negatives: values that only resemble PII, or that the regexes already detect.
NON_PII_TEMPLATES = (
    "{#|##|###|####|#####|######|#.#|#.##|##.#|#,###|#,###,###|##:##|(####)|[##]|####-####|##-##|# - #|$##.##}",
    "{|on |since |updated }{####-##-##|##/##/####|##.##.####|## ~ ####|~ ##, ####}",
    "{version |Version |v|}{#|#.#|#.#.#|#.##.#|#.#.#.#|###.##.###.##|###.###.#.###|##.###.###.###}",
    "{~ ~|~ ~ ~|~ ~ ~ ~|^^^ ~ ~|^^ ^^-^^ #.#|~ ~, ~ #.#|~ ##|## ~|## ~ ~|#### ~|~: ~ ~|~. ~ ~}",
    "{## ## ##|### ###|#### ####|# # # #|ISBN ###-#-##-######-#|^##|^^###|commit &|&|ab.##@mail#.example.com}",
    '{"~"|~ = "~"|size = ##|~=#|https://example.org/~/####|~_~|(~)}',
)
_PUNCTUATION = ".,;:!?|#*$%&-/\"'()<>=+@"
_SCHEMA = "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"

Example = tuple[str, list[tuple[str, int, int]]]


def build_synthetic_dataset(
    spark: SparkSession, num_rows: int = 4_000, seed: int = 0
) -> DataFrame:
    """Return synthetic lines of `text` with their PII `spans`, as code point offsets with exclusive ends."""
    return literal_frame(spark, generate_examples(num_rows, seed), _SCHEMA)


def generate_examples(num_rows: int, seed: int) -> list[Example]:
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(num_rows)]


def _generate_example(rng: Random) -> Example:
    # Mimic scraped text by adding noise to some lines: punctuation between all words, or uniform casing.
    is_noisy = rng.random() < 0.2
    apply_case = rng.choices([str, str.upper, str.capitalize], weights=[18, 1, 1])[0]
    text, spans = "", []
    for _ in range(rng.randint(1, 14)):
        draw = rng.random()
        if draw < 0.1:
            kind = rng.choice(list(PII_TEMPLATES))
            prefix, value, suffix = (
                _fill_template(part, rng)
                for part in re.split("[<>]", rng.choice(PII_TEMPLATES[kind]))
            )
            spans.append((kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix
        elif draw < 0.22:
            text += _fill_template(rng.choice(NON_PII_TEMPLATES), rng)
        elif draw < 0.24:
            repeated_word = rng.choice(
                [_random_letters(rng, 1), _random_cue_word(rng)]
            ) + rng.choice(["", "", ",", "."])
            text += " ".join(
                [rng.choice([str, str.upper, str.capitalize])(repeated_word)]
                * rng.randint(4, 16)
            )
        else:
            text += apply_case(_random_prose_word(rng))
        if is_noisy:
            text += rng.choice(["", " "]) + rng.choice(_PUNCTUATION) * rng.randint(1, 3)
        else:
            text += rng.choice(["", "", "", "", "", ",", "."])
        text += " "
    return text.rstrip(), spans


def _random_cue_word(rng: Random) -> str:
    """Return a random non-title cue word. These are mixed into prose so that a cue alone isn't tagged as PII."""
    return rng.choice(rng.choice(CUE_WORDS[1:]).split())


def _random_prose_word(rng: Random) -> str:
    word = _random_cue_word(rng) if rng.random() < 0.08 else _random_letters(rng, 1)
    return word.capitalize() if rng.random() < 0.2 else word


def _random_letters(rng: Random, min_length: int) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=min_length + int(rng.expovariate(1 / 5)))
    )


def _fill_template(template: str, rng: Random) -> str:
    def generate_key() -> str:
        alphabets = [
            "0123456789abcdef",
            string.ascii_uppercase + string.digits,
            string.ascii_letters + string.digits,
        ]
        return "".join(rng.choices(rng.choice(alphabets), k=rng.randint(11, 40))) + str(
            rng.randrange(10)
        )

    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "*": lambda: rng.choice(string.ascii_uppercase + string.digits),
        "~": lambda: _random_letters(rng, 3).capitalize(),
        "%": generate_key,
        "&": lambda: rng.randbytes(rng.choice([4, 16, 20])).hex(),
        "`": lambda: rng.choice([str.lower, str.capitalize])(_random_letters(rng, 4))
        + str(rng.randrange(1_000)),
    }
    resolved_template = re.sub(
        r"\{(.*?)\}", lambda match: rng.choice(match[1].split("|")), template
    )
    return "".join(
        generators[char]() if char in generators else char for char in resolved_template
    )
