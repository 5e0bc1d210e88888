"""Generate training examples for the secret tagger by injecting credentials and hard negatives into real text.

Real secrets cannot be shared, and corpora do not label them. All credentials here are synthetic and grant no access.
"""

from __future__ import annotations

import base64
import string
from collections.abc import Sequence
from random import Random

Example = tuple[str, list[tuple[int, int]]]

_ALPHANUMERIC = string.ascii_letters + string.digits
_SECRET_NAMES = """
    password passwd pwd passphrase secret token api_key apikey api-key auth_token access_key private_key client_secret
    db_pass credentials auth
""".split()
_KEY_PREFIXES = ("ghp_", "gho_", "glpat-", "sk-", "sk_live_", "hf_", "npm_", "AIza")
_SCHEMES = ("https", "ftp", "postgresql", "mysql", "redis")
_PASSWORD_SYMBOLS = "!#$%&*~"
_SECRET_CONTEXT_PREFIXES = (
    "Authorization: Bearer ",
    "Bearer ",
    "Authorization: Basic ",
    "--password ",
    "--token ",
)
_SECRET_PHRASES = (
    "the password is ",
    "my key is ",
    "the secret is ",
    "with token ",
    "password ",
)
_NON_SECRET_NAMES = "name user host port path version timeout max_tokens key_length title id mode Note".split()
_NON_SECRET_WORDS = "meadow winter station copper lantern quietly harbour seventeen internationalisation".split()
# The prefix and suffix of a named value in code, config files, JSON, XML, connection strings and query strings.
_ASSIGNMENT_TEMPLATES = (
    ('{} = "', '"'),
    ("{}='", "'"),
    ("{} = ", ""),
    ("{}=", ""),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("'{}' => '", "',"),
    ("<{}>", "</{}>"),
    (";{}=", ";"),
    ("&{}=", ""),
)


def _random_string(rng: Random, alphabet: str, *lengths: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.choice(lengths)))


def _random_key(rng: Random) -> str:
    """Generate a credential that is identifiable by its format alone."""
    return rng.choice(
        [
            _random_string(rng, "0123456789abcdef", 32, 40, 64),
            _random_string(rng, "0123456789ABCDEF", 32, 40),
            _random_string(rng, _ALPHANUMERIC, 24, 28, 32, 40, 48),
            base64.b64encode(rng.randbytes(rng.randint(22, 48))).decode(),
            rng.choice(_KEY_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 24, 36),
            f"xox{rng.choice('bp')}-{_random_string(rng, string.digits, 11, 12)}-{_random_string(rng, _ALPHANUMERIC, 24)}",
            "AKIA" + _random_string(rng, string.ascii_uppercase + "234567", 16),
            "eyJ{}.eyJ{}.{}".format(
                *(
                    _random_string(rng, _ALPHANUMERIC + "-_", 20, 33, 43)
                    for _ in range(3)
                )
            ),
        ]
    )


def _random_password(rng: Random, word: str) -> str:
    """Generate a credential that is identifiable only from its context."""
    word_password = rng.choice([word, word.capitalize()]) + _random_string(
        rng, string.digits, 1, 2, 4
    )
    password = rng.choice(
        [word_password, _random_string(rng, _ALPHANUMERIC, 8, 10, 12, 16, 20)]
    )
    pos = rng.randrange(2, len(password))
    return (
        password[:pos] + rng.choice(_PASSWORD_SYMBOLS) + password[pos:]
        if rng.random() < 0.25
        else password
    )


def _random_assignment(rng: Random, names: Sequence[str]) -> tuple[str, str]:
    prefix, suffix = rng.choice(_ASSIGNMENT_TEMPLATES)
    name = rng.choice(names)
    name = name.upper() if rng.random() < 0.3 else name
    return prefix.format(name), suffix.format(name)


def _random_login(rng: Random, word: str) -> tuple[str, str, str]:
    """Generate (prefix, password, suffix) for a user:password pair in a URL or on a command line."""
    user, host = rng.choices(_NON_SECRET_WORDS, k=2)
    url_context = f"{rng.choice(_SCHEMES)}://{user}:", f"@{host}.example.com/{word}"
    prefix, suffix = rng.choice([url_context, url_context, (f"-u {user}:", "")])
    return prefix, _random_password(rng, word), suffix


def _random_secret(rng: Random, word: str) -> tuple[str, str, str]:
    """Generate a credential with its context, as (prefix, secret, suffix)."""
    value = _random_key(rng) if rng.random() < 0.6 else _random_password(rng, word)
    prefix, suffix = _random_assignment(rng, _SECRET_NAMES)
    cue = rng.choice(_SECRET_CONTEXT_PREFIXES + _SECRET_PHRASES)
    punctuation = rng.choice(["", "", ".", ","])
    variants = [
        (prefix, value, suffix),
        (cue, value, punctuation),
        ("", _random_key(rng), punctuation),
        _random_login(rng, word),
    ]
    return rng.choices(variants, weights=[5, 2, 2, 1])[0]


def _random_secret_reference(rng: Random, first: str, second: str) -> str:
    """Generate code that references a credential without containing its value."""
    name = f"{first}_{second}"
    source = rng.choice(
        [
            f"${{{name.upper()}}}",
            f"<{first}-{second}>",
            f"{name}()",
            f"{first}.{second}",
            "None",
        ]
    )
    return rng.choice(_SECRET_NAMES) + rng.choice([" = ", "=", ": "]) + source


def _random_hard_negative(rng: Random, words: Sequence[str]) -> str:
    first, second, third = rng.choices(words, k=3)

    def digits(*lengths: int) -> str:
        return _random_string(rng, string.digits, *lengths)

    value = rng.choice(
        [
            digits(1, 2, 4, 9, 16),
            first,
            f"{first}{digits(1, 2)}",
            f"{first}{second.capitalize()}{third.capitalize()}",
            f"{first}_{second}_{third}".upper(),
            f"{first}-{second}-{digits(4)}",
            f"{first}.{digits(2)}@{second}{digits(1)}.example.com",
            f"https://www.{first}.example.org/{second}/{digits(4)}/{third}.html",
            f"{rng.choice(_SCHEMES)}://{first}:{digits(2, 4)}/{second}",
            f"mailto:{first}{digits(0, 2)}@{second}.example.com",
            f"/{first}/{second.capitalize()}{digits(1)}/{third}.txt",
            f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}",
            f"{digits(4)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}Z",
            ".".join(digits(1, 2, 3) for _ in range(rng.randint(2, 4))),
            "-".join(
                _random_string(rng, "0123456789abcdef", length)
                for length in (8, 4, 4, 4, 12)
            ),
            f"commit {_random_string(rng, '0123456789abcdef', 7, 12)}",
            f"{first[:3].upper()}-{digits(1)}.{digits(1)}",
        ]
    )
    prefix, suffix = _random_assignment(rng, _NON_SECRET_NAMES)
    mention = rng.choice([*_SECRET_PHRASES, f"{rng.choice(_SECRET_NAMES)} "]) + first
    return rng.choice(
        [
            value,
            value,
            prefix + value + suffix,
            mention,
            _random_secret_reference(rng, first, second),
        ]
    )


def generate_examples(
    passages: Sequence[str], n_examples: int, seed: int
) -> list[Example]:
    """Generate texts with their secret spans in code points. Each text is prose from the passages or config lines."""
    rng, examples = Random(seed), []
    for i in range(n_examples):
        prose = (
            passages[i % len(passages)].split()
            if passages
            else rng.choices(_NON_SECRET_WORDS, k=12)
        )
        words = [
            word.lower() for word in prose if word.isalpha() and len(word) > 3
        ] or _NON_SECRET_WORDS
        separator, segments = (
            ("\n", [])
            if rng.random() < 0.2
            else (" ", [(word, "", "") for word in prose])
        )
        injected = [
            (_random_hard_negative(rng, words), "", "")
            for _ in range(rng.randint(0, 3))
        ]
        injected += [
            _random_secret(rng, rng.choice(words))
            for _ in range(rng.choice([0, 1, 1, 2]))
        ]
        for segment in injected:
            segments.insert(rng.randint(0, len(segments)), segment)
        text, spans = "", []
        for prefix, secret, suffix in segments:
            if secret:
                spans.append((len(text + prefix), len(text + prefix + secret)))
            text += prefix + secret + suffix + separator
        examples.append((text, spans))
    return examples
