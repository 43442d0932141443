"""Synthetic training data for the secret tagger: fake secrets and hard negatives in real passages.

Corpora have no secret labels, and real secrets shouldn't be used as training data. Every value here
is randomly generated and is not a valid credential.
"""

import string
import textwrap
import uuid
from base64 import b64encode
from collections.abc import Iterator, Sequence
from random import Random

from stratolake.llm.secret_features import CUES, SECRET_CUES

ALPHANUMERIC = string.ascii_letters + string.digits
HEX = string.digits + "abcdef"

# Sampling weight of each kind of insertion, in percent.
INSERTION_WEIGHTS = {"key": 24, "password": 14, "block": 6, "harmless": 30, "code": 26}

# In these templates, ``{name}`` is the variable name and ``{}`` is the value.
ASSIGNMENT_TEMPLATES = (
    "{name}={}",
    "{name} = {}",
    '{name} = "{}"',
    "{name}='{}'",
    "{name}: {}",
    '"{name}": "{}",',
    "<{name}>{}</{name}>",
    'connect(host, {name}="{}")',
)
SECRET_TEMPLATES = (
    "the {name} is {}",
    "set the {name} to {}",
    "--{name} {}",
    "?{name}={}&page=2",
)
KEY_TEMPLATES = ("{}", '"{}"', "Authorization: Bearer {}", "Authorization: Basic {}")
PASSWORD_TEMPLATES = (
    "postgres://admin:{}@db.example.org/main",
    "https://bot:{}@example.org",
    "login bot {name} {}",
)
NON_SECRET_TEMPLATES = (
    "the {name} is required",
    "a {name} to the door",
    "forgot your {name}? Ask",
    "keep the {name} somewhere safe.",
    "the {name} was lost",
    "a basic idea of the bearer bond",
)
# Source code templates; each ``{}`` is an identifier.
STATEMENT_TEMPLATES = (
    "{name} = {}[{number}]",
    "{name} = {}[-{number}].{}",
    "{name} = {}[{number}:]",
    "{name} = {}({}, {number})",
    "{name} = {}*{number} + {}/{}",
    "{name} = {}.{}({}={})",
    "class {}({}):",
    "def {}({}, {}={number}) -> {}[{}]:",
    "if {} is {}({}):",
    "if {} in ('{}', '{}'):",
    "raise {}('{} %s' % {})",
    "from {}.{} import {}, {}",
    "from {} import (\n    {},\n    {},\n    {},\n    {},\n    {},\n)",
    "{name} = [\n    '{}',\n    '{}',\n    '{}',\n    '{}',\n]",
    "{}:\n    {}\n    {}\n    {}/{}/{}",
    r"b'\x{code:.2}\x00\x0{number:.1}\x{code:.2}\xff\x1{code:.1}'",
    "{}<{}> {} = new {}();",
    "see ``{}`` or :{}:`{}.{}`",
    r"0x{code}: '\u{code}\u{code}',",
    r"r'(?P<{}>\d\d)[A-Za-z0-9_]+\s*'",
    r"C:\{}\{}\{}",
)
PEM_LABELS = ("PRIVATE KEY", "RSA PRIVATE KEY", "EC PRIVATE KEY", "OPENSSH PRIVATE KEY")
PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "os.environ[name]",
    "process.env.NAME",
    "your_value_here",
)
FILLER_TEXT = "the report of this week shows how our team will build and test a small service for users"

# A text and the (start, end) offsets of the secrets inserted into it.
Example = tuple[str, list[tuple[int, int]]]


def generate_examples(
    passages: Sequence[str], count: int, seed: int
) -> Iterator[Example]:
    """Yield ``count`` short examples of two insertions each, using ``passages`` as context."""
    rng = Random(seed)
    for i in range(count):
        context_words = (
            passages[i % len(passages)].split(" ") if passages and i % 4 else []
        )
        context_words += rng.choices(
            FILLER_TEXT.split(), k=max(0, 12 - len(context_words))
        )
        is_prose = rng.random() < 0.7
        text, spans = "", []
        for segment in range(2):
            prefix, secret, suffix = _generate_insertion(rng, context_words)
            text += " ".join(
                context_words[4 * segment :][: 4 * is_prose] + [prefix]
            ).lstrip()
            spans += [(len(text), len(text) + len(secret))] * bool(secret)
            text += (
                secret
                + suffix
                + (rng.choice((" ", " ", ". ", "\n")) if is_prose else "\n")
            )
        yield text + " ".join(context_words[8:] * is_prose), spans


def _generate_insertion(rng: Random, context_words: list[str]) -> tuple[str, str, str]:
    """Return ``(prefix, secret, suffix)``, or ``(text, "", "")`` for a negative example."""
    (kind,) = rng.choices(list(INSERTION_WEIGHTS), list(INSERTION_WEIGHTS.values()))
    if kind == "harmless":
        return _generate_non_secret(rng, context_words), "", ""
    if kind == "code":
        return _generate_statement(rng), "", ""
    if kind == "block":
        return _generate_pem_block(rng)
    kind_templates = KEY_TEMPLATES if kind == "key" else PASSWORD_TEMPLATES
    template = rng.choice(
        rng.choice(
            (ASSIGNMENT_TEMPLATES, SECRET_TEMPLATES + kind_templates, kind_templates)
        )
    )
    prefix, suffix = template.replace("{name}", _generate_name(rng, kind)).split("{}")
    return (
        prefix,
        _generate_key(rng) if kind == "key" else _generate_password(rng),
        suffix,
    )


def _generate_name(rng: Random, kind: str) -> str:
    name = rng.choice(("", "", "api_", "db_", "client_")) + rng.choice(
        CUES[kind].split()
    )
    return rng.choice((name, name, name.upper(), name.title()))


def _generate_random_string(
    rng: Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _generate_key(rng: Random) -> str:
    body = _generate_random_string(rng, ALPHANUMERIC, 20, 48)
    digits = _generate_random_string(rng, string.digits, 10, 13)
    base64_alphabet = ALPHANUMERIC + rng.choice(("+/", "-_"))
    prefix = rng.choice(CUES["prefix"].split())
    return rng.choice(
        (
            body,
            f"{prefix}_{body}",
            f"{prefix}-{body}",
            f"{prefix}_{rng.choice(('live', 'test'))}_{body}",
            f"{prefix}-{digits}-{body}",
            f"{prefix.upper()}.{body}.{_generate_random_string(rng, ALPHANUMERIC, 20, 48)}",
            "eyJ"
            + ".".join(
                _generate_random_string(rng, ALPHANUMERIC, 20, 60) for _ in range(3)
            ),
            body[:4]
            + _generate_random_string(rng, base64_alphabet, 30, 56)
            + body[-4:],
            _generate_random_string(rng, rng.choice((HEX, HEX.upper())), 32, 64),
            _generate_random_string(
                rng, string.ascii_uppercase + string.digits, 20, 32
            ),
        )
    )


def _generate_pem_block(rng: Random) -> tuple[str, str, str]:
    label = rng.choice(PEM_LABELS)
    body = b64encode(rng.randbytes(rng.randint(90, 220)))
    lines = textwrap.fill(body.decode().rstrip("="), rng.choice((64, 70, 76)))
    return (
        f"-----BEGIN {label}-----\n",
        lines,
        "=" * body.count(b"=") + f"\n-----END {label}-----",
    )


def _generate_password(rng: Random) -> str:
    word = _generate_random_string(rng, string.ascii_lowercase, 5, 10)
    digits = _generate_random_string(rng, string.digits, 1, 4)
    return rng.choice(
        (
            word + digits,
            word.title() + digits,
            word.title() + rng.choice("!#$_-") + digits,
            _generate_random_string(rng, ALPHANUMERIC, 8, 20),
            rng.choice("!#$%&*@").join(
                _generate_random_string(rng, ALPHANUMERIC, 3, 7) for _ in range(3)
            ),
        )
    )


def _generate_statement(rng: Random) -> str:
    def generate_identifier() -> str:
        parts = rng.choices(FILLER_TEXT.split(), k=rng.randint(1, 4))
        camel_case = "".join(map(str.title, parts))
        acronym = _generate_random_string(rng, string.ascii_uppercase, 2, 4)
        base_name = rng.choice(
            (
                parts[0],
                parts[0],
                "".join(parts),
                "_".join(parts),
                camel_case,
                camel_case,
            )
        )
        numbered_name = base_name + _generate_random_string(rng, string.digits, 1, 3)
        return rng.choice(
            (
                *[base_name] * 6,
                camel_case + acronym,
                acronym + camel_case,
                numbered_name,
            )
        )

    template = rng.choice(STATEMENT_TEMPLATES)
    return template.format(
        *(generate_identifier() for _ in range(template.count("{}"))),
        name=(
            generate_identifier()
            if rng.random() < 0.85
            else _generate_name(rng, rng.choice(SECRET_CUES))
        ),
        number=_generate_random_string(rng, string.digits, 1, 2),
        code=_generate_random_string(rng, HEX, 4, 4),
    )


def _generate_non_secret(rng: Random, context_words: list[str]) -> str:
    alpha_words = [
        word for word in context_words if word.isalpha()
    ] or FILLER_TEXT.split()
    parts = rng.choices(
        rng.choice((alpha_words, FILLER_TEXT.split())), k=rng.randint(2, 6)
    )
    numbers = [_generate_random_string(rng, string.digits, 1, 4) for _ in range(4)]
    value = rng.choice(
        (
            parts[0],
            parts[0] + numbers[0],
            "".join(parts),
            "".join(parts).upper(),
            "".join(map(str.title, parts)) + rng.choice(("", "", numbers[0])),
            rng.choice("_-./").join(parts),
            rng.choice(".-:/ ").join(numbers),
            _generate_random_string(rng, string.digits, 4, 20),
            _generate_random_string(rng, HEX, 6, 12),
            str(uuid.UUID(int=rng.getrandbits(128))),
            f"+1 ({numbers[0]}) {numbers[1]}-{numbers[2]}",
            f"{parts[0]}.{numbers[0]}@{parts[1]}{numbers[1][0]}.example.org",
            f"https://example.org/{'/'.join(parts)}?page={numbers[0]}",
            f"20{numbers[0]:0>2.2}-01-15T10:{numbers[1]:0>2.2}:00Z",
        )
    )
    secret_name = _generate_name(rng, rng.choice(SECRET_CUES))
    return rng.choice(
        (
            value,
            value,
            rng.choice(ASSIGNMENT_TEMPLATES).format(
                value, name=_generate_name(rng, "public")
            ),
            rng.choice(ASSIGNMENT_TEMPLATES).format(value, name=parts[-1]),
            rng.choice(ASSIGNMENT_TEMPLATES).format(
                rng.choice(PLACEHOLDERS), name=secret_name
            ),
            rng.choice(NON_SECRET_TEMPLATES).format(name=secret_name),
        )
    )
