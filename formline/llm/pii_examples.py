"""Synthetic training data to bootstrap the PII tagger. All names, numbers and keys are fictitious.

Covers common formats and context words, along with hard negatives that resemble PII. For better results, extend or
replace it with hand-labelled lines from your own corpus.
"""

import re
from random import Random
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from formline.sources.tables import create_local_df

LABELLED_LINES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, stop: long>>"
)

# Placeholders: # is a digit, ^ an uppercase letter, ~ a hex digit, ` a letter or digit, <w> a word and <W> a name.
_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "~": "0123456789abcdef",
    "`": ascii_letters + digits,
}

# Value templates and context phrases for each PII kind.
_PII_TEMPLATES = {
    "email": (
        [
            "<w>@<w>.com",
            "<w>.<w>@<w>.org",
            "<w>.##@<w>#.<w>.com",
            "<W>_<w>##@<w>-<w>.net",
            "<w>##@<w>.<w>.de",
        ],
        ["{}", "{}", "write to {}", "e-mail: {}", "<{}>", "courriel : {}"],
    ),
    "phone": (
        [
            "(###) ###-####",
            "###-###-####",
            "+# (###) ###-####",
            "+## ## #### ####",
            "0# ## ## ## ##",
            "0### ######",
        ],
        [
            "call {}",
            "phone: {}",
            "Tel. {}",
            "mobile {}",
            "fax {}",
            "Telefon: {}",
            "téléphone : {}",
            "teléfono {}",
        ],
    ),
    "card": (
        ["#### #### #### ####", "####-####-####-####", "####.####.####.####", "#" * 16],
        [
            "card {}",
            "card number: {}",
            "Visa {}",
            "Kreditkarte {}",
            "carte {}",
            "tarjeta {}",
        ],
    ),
    "secret": (
        [
            "~" * 32,
            "~" * 40,
            "~" * 64,
            "`" * 24,
            "`" * 36,
            "<w>_" + "`" * 30,
            "<w>-" + "`" * 40,
        ],
        [
            f"{key}{assignment}"
            for key in (
                "token",
                "secret",
                "password",
                "api_key",
                "key",
                "API_KEY",
                "access_token",
                "Passwort",
            )
            for assignment in (' = "{}"', "={}", ": {}", " = '{}'", " is {}")
        ]
        + ["Authorization: Bearer {}"] * 3,
    ),
    "identifier": (
        ["###-##-####", "###-##-####", "^^######^", "^########", "########^"],
        [
            "SSN {}",
            "SSN: {}",
            "social security number {}",
            "passport {}",
            "passport no. {}",
            "DNI {}",
            "Ausweis {}",
        ],
    ),
    "name": (
        ["<W> <W>", "<W> <W>", "<W> <W>-<W>", "<W>"],
        [
            "Mr {}",
            "Mr. {}",
            "Mrs. {}",
            "Ms {}",
            "Dr. {}",
            "Herr {}",
            "Frau {}",
            "Madame {}",
            "Monsieur {}",
            "señor {}",
        ]
        + ["señora {}", "my name is {}", "Name: {}", "Dear {},"],
    ),
    "address": (
        [
            f"{number} <W> {suffix}"
            for number in ("##", "###", "####")
            for suffix in ("Street", "Road", "Avenue", "Lane")
        ],
        ["{}", "lives at {}", "Address: {}", "send it to {},"],
    ),
}

# Hard negatives that resemble PII: dates, amounts, versions, checksums, titles and standalone context words.
_NON_PII_TEMPLATES = (
    "####-##-##; ##/##/####; ##:##; in ####; (####); ####-####; ##.#%; $#,###.##; ### ###; #; ##; ###; #####; #.#; "
    "version #.#.##; version #; pp. ###-###; ISBN ###-#-###-#####-#; order ########; ## ## ##; ^^ ^^-^^ #.#; ^^^; "
    f"{'#' * 16}; {'#' * 13}; {'~' * 40}; commit {'~' * 40}; sha256: {'~' * 64}; id = \"{'~' * 32}\"; "
    '<w> = "<w>"; <w> = ##; <w>_<w>(<w>, #); <W> <W>; the <W> <W> <W>; <W>-<W>; <W>: <W>; https://<w>.org/<w>/##; '
    "<w>.<w>; the key is <w>; a secret <w>; each token <w>; the password <w>; call <w>; the card <w>; the name <w>; "
    f"the street <w>; phone <w>; (c) #### <W> <W>; {'<W> ' * 4}<W>; {'<W> ' * 8}<W>; {'<W> ' * 14}<W>; {'## ' * 9}##"
).split("; ")

# Common English, German, French and Spanish words, and the syllables used to generate all other words.
_COMMON_WORDS = "the of and to a in is it for at by my der die und von zu le la de les et un el los que y en no".split()
_SYLLABLES = [
    head + vowel + tail
    for head in "bcdfghlmnprstv"
    for vowel in "aeiouéü"
    for tail in ("", "n", "st")
]


def build_synthetic_labels(spark: SparkSession, num_lines: int = 4_000) -> DataFrame:
    """Build a deterministic training DataFrame for `fit_pii_tagger`."""
    return create_local_df(
        spark, generate_labelled_lines(num_lines), LABELLED_LINES_SCHEMA
    )


def generate_labelled_lines(
    num_lines: int, seed: int = 0
) -> list[tuple[str, list[dict]]]:
    """Generate (text, PII spans) pairs. Each text mixes filler words with up to two PII or non-PII phrases."""
    rng, lines = Random(seed), []
    for _ in range(num_lines):
        sep = rng.choice(
            [" "] * 12
            + [" | ", ", ", "\t", f"{rng.choice('!*#%$&-') * rng.randint(1, 3)} "]
        )
        text, spans = _random_filler(rng, sep), []
        for _ in range(2):
            if rng.random() < 0.5:
                text += _fill_template(rng, rng.choice(_NON_PII_TEMPLATES))
            else:
                kind = rng.choice(list(_PII_TEMPLATES))
                template, phrase = map(rng.choice, _PII_TEMPLATES[kind])
                start = len(text) + phrase.index("{}")
                value = _fill_template(rng, template)
                spans.append({"kind": kind, "start": start, "stop": start + len(value)})
                text += phrase.format(value)
            text += rng.choice(
                [sep, sep, sep, f". {_random_word(rng).title()}{sep}"]
            ) + _random_filler(rng, sep)
        lines.append((text.upper() if rng.random() < 0.08 else text, spans))
    return lines


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5)))[rng.randint(0, 1) :]


def _random_filler(rng: Random, sep: str) -> str:
    words = [
        rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else _random_word(rng)
        for _ in range(rng.randint(0, 6))
    ]
    if len(words) > 1 and rng.random() < 0.6:
        index = rng.randrange(len(words))
        words[index] = words[index].title()
        words[index - 1] += rng.choice([".", ".", ",", "?", ""])
    return "".join(word + sep for word in words)


def _fill_template(rng: Random, template: str) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] in _PLACEHOLDER_ALPHABETS:
            return rng.choice(_PLACEHOLDER_ALPHABETS[match[0]])
        return _random_word(rng).title() if match[0] == "<W>" else _random_word(rng)

    return re.sub(r"<[wW]>|[#^~`]", fill_placeholder, template)
