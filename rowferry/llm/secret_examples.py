"""Generate synthetic credentials in realistic contexts, to train the tagger on secrets that no regex covers.

A corpus has no labelled secrets, so these examples embed random values and harmless look-alikes in corpus text and in
config files. None of the values is, or resembles, a specific real credential.
"""

from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

# Config keys that hold a secret, followed by some that do not.
SECRET_NAMES = """
    access_key accessToken api_key apiKey auth auth_token client_secret credentials db_password encryption_key
    master_key passphrase passwd password private_key pwd secret secret_key session_key signing_key token
""".split()
NON_SECRET_NAMES = """
    author className color date host id label language license name path port title url user version
""".split()
# Publicly documented access token prefixes.
TOKEN_PREFIXES = (
    "AIza",
    "gho_",
    "ghp_",
    "glpat-",
    "hf_",
    "npm_",
    "pypi-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# In these templates, "@" is the placeholder for the value.
ASSIGNMENT_TEMPLATES = (
    "{name}=@",
    "export {NAME}=@",
    '{name} = "@"',
    "{name} = '@';",
    '"{name}": "@",',
    "{name}: @",
    "--{name} @",
)
PHRASE_TEMPLATES = (
    "Authorization: Bearer @",
    "Authorization: Basic @",
    "the password is @",
    "-----BEGIN PRIVATE KEY-----\n@\n-----END PRIVATE KEY-----",
)
PLACEHOLDERS = (
    "null",
    "None",
    "true",
    "${VALUE}",
    "<hidden>",
    "****",
    "{{ value }}",
    "TODO",
)

_ALPHANUMERIC = ascii_letters + digits
_HEX = digits + "abcdef"
_FILE_NAMES = (None, None, "settings.yaml", ".env", "main.py")


class TrainingExample(NamedTuple):
    """A training document with the start and end offsets of each secret in it."""

    text: str
    spans: list[tuple[int, int]]
    path: str | None = None


def generate_synthetic_examples(
    corpus_texts: Sequence[str], count: int, seed: int
) -> Iterator[TrainingExample]:
    """Generate config files, and excerpts of ``corpus_texts`` interleaved with config-style lines."""
    rng = Random(seed)
    sentences = [words for text in corpus_texts if (words := text.split())] or [
        NON_SECRET_NAMES
    ]
    for _ in range(count):
        is_config, text, spans = rng.random() < 0.3, "", []
        for _ in range(rng.randint(2, 6) if is_config else rng.randint(1, 2)):
            if not is_config:
                text += _sample_prose(rng, sentences) + " "
            prefix, secret, suffix = (
                _generate_secret_line(rng)
                if rng.random() < 0.5
                else (_generate_non_secret_line(rng), "", "")
            )
            spans += (
                [(len(text + prefix), len(text + prefix + secret))] if secret else []
            )
            text += (
                prefix
                + secret
                + suffix
                + ("\n" if is_config else rng.choice([" ", " ", ". ", ", ", "\n"]))
            )
        if is_config:
            yield TrainingExample(text, spans, rng.choice(_FILE_NAMES))
        else:
            yield TrainingExample(text + _sample_prose(rng, sentences), spans)


def _generate_secret_line(rng: Random) -> tuple[str, str, str]:
    """Generate a line containing a secret, as a ``(prefix, secret, suffix)`` tuple."""
    style = rng.random()
    if style < 0.25:
        return "", _generate_standalone_secret(rng), ""
    if style < 0.32:
        url_prefix = (
            f"{rng.choice(['https', 'mysql', 'postgres', 'redis'])}://{_word(rng)}:"
        )
        return (
            url_prefix,
            _random_string(rng, _ALPHANUMERIC, 10, 24),
            f"@{_word(rng)}.example/{_word(rng)}",
        )
    name = rng.choice(SECRET_NAMES)
    template = (
        rng.choice(PHRASE_TEMPLATES)
        if style < 0.47
        else rng.choice(ASSIGNMENT_TEMPLATES).format(name=name, NAME=name.upper())
    )
    prefix, _, suffix = template.partition("@")
    values = (
        _generate_standalone_secret(rng),
        _random_string(rng, _ALPHANUMERIC, 10, 40),
        _random_string(rng, _HEX, 16, 64),
    )
    return prefix, rng.choice(values), suffix


def _generate_standalone_secret(rng: Random) -> str:
    """Generate a value that is a secret in any context: a token with a known prefix, a JWT or a Base64 key."""
    return rng.choice(
        (
            rng.choice(TOKEN_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 24, 48),
            rng.choice(TOKEN_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 24, 48),
            "eyJ"
            + ".".join(_random_string(rng, _ALPHANUMERIC, 18, 60) for _ in range(3)),
            rng.choice(ascii_letters)
            + _random_string(rng, _ALPHANUMERIC + "+/", 38, 86)
            + "A=="[: rng.randint(1, 3)],
        )
    )


def _generate_non_secret_line(rng: Random) -> str:
    def random_digits(least: int, most: int | None = None) -> str:
        return _random_string(rng, digits, least, most or least)

    value = rng.choice(
        (
            "-".join(
                _random_string(rng, _HEX, size, size) for size in (8, 4, 4, 4, 12)
            ),
            f"{_word(rng)}.{random_digits(1, 3)}@{_word(rng)}{random_digits(0, 2)}.example.com",
            f"https://{_word(rng)}.example.org/{_word(rng)}/{random_digits(2, 6)}?page={random_digits(1)}",
            f"+{random_digits(1, 2)} ({random_digits(3)}) {random_digits(3)}-{random_digits(4)}",
            ".".join(random_digits(1, 3) for _ in range(rng.randint(2, 4))),
            f"{random_digits(4)}-{random_digits(2)}-{random_digits(2)}T{random_digits(2)}:{random_digits(2)}Z",
            _word(rng) + "".join(_word(rng).title() for _ in range(rng.randint(1, 5))),
            rng.choice("/_-.").join(_word(rng) for _ in range(rng.randint(2, 6))),
            _random_string(rng, rng.choice([ascii_lowercase, ascii_uppercase]), 3, 60),
            _random_string(rng, _HEX, 6, 12),
            random_digits(2, 20),
        )
    )
    if rng.random() < 0.5:
        return value
    name = rng.choice(NON_SECRET_NAMES)
    if rng.random() < 0.25:
        name = rng.choice(SECRET_NAMES)
        value = rng.choice(PLACEHOLDERS)
    return (
        rng.choice(ASSIGNMENT_TEMPLATES)
        .format(name=name, NAME=name.upper())
        .replace("@", value)
    )


def _sample_prose(rng: Random, sentences: Sequence[list[str]]) -> str:
    """Sample a text excerpt, occasionally inserting a secret keyword with no value as a hard negative."""
    words = rng.choice(sentences)
    start = rng.randrange(len(words))
    words = words[start : start + rng.randint(0, 20)]
    if rng.random() < 0.2:
        words.insert(
            rng.randint(0, len(words)),
            rng.choice(SECRET_NAMES) + rng.choice(["", " is"]),
        )
    return " ".join(words)


def _word(rng: Random) -> str:
    return _random_string(rng, ascii_lowercase, 3, 9)


def _random_string(rng: Random, alphabet: str, least: int, most: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(least, most)))
