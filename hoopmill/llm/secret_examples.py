"""Synthetic training data for the secret tagger: text with injected credentials and hard negatives.

A labelled dataset of live secrets is neither available nor safe to collect. Every value here is
randomly generated in a common credential format and grants no access. Source code is full of
identifiers that resemble secrets, so synthetic code and configuration files are included too.
"""

import re
import string
from random import Random

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# Contexts where credentials typically appear, followed by neutral contexts that carry no signal.
_SECRET_TEMPLATES = (
    '<secret> = "{}"',
    "<secret> = '{}'",
    "<secret>: {}",
    "<secret>={}",
    '"<secret>": "{}",',
    "export <SECRET>={}",
    '<SECRET> = "{}"',
    "<secret>: '{}'",
    '<name>(<name>, <secret>="{}")',
    "Authorization: Bearer {}",
    "X-Api-Key: {}",
    "--password {}",
    "<word>://<word>:{}@<word>.example.com/<word>",
    "my password is {}",
)
_NEUTRAL_TEMPLATES = (
    "see {}",
    "({})",
    '<name> = "{}"',
    "<name>: {}",
    '"<name>": "{}",',
    "export <CONSTANT>={}",
    "--<word> {}",
    "<Type>('{}')",
)
_SECRET_NAMES = (
    "token password pwd pass passwd passphrase secret client_secret access_key private_key api_key"
    " apiKey secret_key auth_token access_token db_password db_pass credential"
).split()
_PLACEHOLDERS = (
    "None",
    "null",
    "********",
    "<your-key>",
    "${KEY}",
    "$KEY",
    "required",
    "",
)
_TOKEN_PREFIXES = ("ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "hf_", "AIza")
# Words and abbreviations commonly used in identifiers.
_PLAIN_WORDS = (
    "abstract add address args array async attribute base batch block buffer build bytes cache call"
    " check class client close config connection context count create ctx data decode default dict"
    " encoding entry error event exception exit factory field file flags format frame get handler"
    " header host http id index info input item iter json key kwargs length line list loader lock"
    " log map max method min mode module name next node not object offset open option output parser"
    " path pool port proxy query queue read render request response result runtime self server set"
    " size socket ssl state stream string struct sys table text thread timeout type url user value"
    " warning window wrapper write xml zip"
).split()
_NUMBERED_WORDS = (
    "base64 ec2 int32 ipv4 iso8859 md5 oauth2 rfc2822 s3 sha256 utf8 v2 x509".split()
)
_CODE_LINE_TEMPLATES = (
    "import <name>",
    "from <name> import <Type>, <name>",
    "class <Type>(<Type>):",
    "def <name>(self, <name>, <secret>=None):",
    "    raise <Type>('<word> <word> <word>')",
    "except (<Type>, <Type>) as <word>:",
    "if isinstance(<name>, <Type>) and not <secret>:",
    "    return <name>.<name>(<name>, <number>)",
    "<name> = <name>[<number>:<number>] + <CONSTANT>",
    "<CONSTANT> = <number>",
    "self.<secret> = <secret>",
    "<secret> = <name>.<name>(<name>)",
    "<secret> = <name>()",
    "<name>(<name>=<name>, <secret>=<name>)",
    '<secret> = os.environ["<SECRET>"]',
    "<name> = ['<Type>', '<name>', '<CONSTANT>']",
    "# <word> <word> <Type> <word>, see <name>().",
    '    """<Type> <word> <word> <secret>."""',
    "const <name> = await <name>.<name>({ <name>: <number> });",
    "private static final <Type> <CONSTANT> = new <Type>();",
    '    "<name>": "<name>",',
    "  <name>: <word>-<word>:<number>",
    "<CONSTANT>=/<word>/<word>/<name>.<word>",
    "[<name>]",
    "<name> = <signs>",
    "<name> = re.compile(r'<signs>')",
    "<CONSTANT> += '<signs>'",
    "<signs> <signs>",
    "<Type>/<name>/<name>.h",
    "",
)

Example = tuple[str, list[tuple[int, int]]]


def inject_secrets(
    text: str, draw: Random, count: int = 1, between: str = " "
) -> Example:
    """Insert secrets or hard negatives into ``text`` at random ``between`` delimiters.

    Return the new text and the spans of the secrets.
    """
    parts = text.split(between)
    output = ""
    spans = []
    prev_index = 0
    for index in sorted(draw.choices(range(len(parts) + 1), k=count)):
        output += between.join(parts[prev_index:index]) + draw.choice([between, "\n"])
        template, value, is_secret = _generate_insertion(draw)
        prefix, suffix = _render_template(template, draw).split("{}")
        spans += [(start := len(output) + len(prefix), start + len(value))] * is_secret
        output = output + prefix + value + suffix + draw.choice([between, "\n"])
        prev_index = index
    return output + between.join(parts[prev_index:]), spans


def generate_source_file(draw: Random) -> Example:
    """Generate code and configuration with secrets and hard negatives on their own lines."""
    lines = draw.choices(_CODE_LINE_TEMPLATES, k=draw.randint(1, 16))
    return inject_secrets(
        _render_template("\n".join(lines), draw), draw, draw.randint(2, 6), between="\n"
    )


def _generate_insertion(draw: Random) -> tuple[str, str, bool]:
    """Return a context template, the value to insert into it, and whether the value is a secret."""
    kind = draw.choices(["named", "bare", "placeholder", "harmless"], [7, 4, 2, 7])[0]
    neutral_template = draw.choice(["{}", draw.choice(_NEUTRAL_TEMPLATES)])
    if kind == "named":
        return (
            draw.choice(_SECRET_TEMPLATES),
            draw.choice([_random_token, _random_password])(draw),
            True,
        )
    if kind == "bare":
        return neutral_template, _random_token(draw), True
    if kind == "placeholder":
        return draw.choice(_SECRET_TEMPLATES), draw.choice(_PLACEHOLDERS), False
    return neutral_template, _random_hard_negative(draw), False


def _render_template(template: str, draw: Random) -> str:
    """Replace each ``<kind>`` placeholder with a random identifier, word or number."""

    def random_words() -> list[str]:
        count = draw.choice([1, 2, 2, 3, 5])
        pools = draw.choices([_PLAIN_WORDS, _NUMBERED_WORDS], [9, 1], k=count)
        return list(map(draw.choice, pools))

    def random_camel_case() -> str:
        return "".join(
            draw.choices([word.title(), word.upper()], [6, 1])[0]
            for word in random_words()
        )

    def random_expression() -> str:
        """Mix punctuation with letters, digits and identifiers, as in formulas, regexes and rules."""
        operands = [
            *_random_string(draw, _ALPHANUMERIC, 9),
            draw.choice(_PLAIN_WORDS),
            random_camel_case(),
            "",
        ]
        return "".join(
            draw.choice(operands) + symbol * draw.choice([1] * 9 + [2, 2, 12])
            for symbol in _random_string(draw, string.punctuation + "!+-./=" * 3, 1, 7)
        )

    generators = {
        "signs": random_expression,
        "word": lambda: draw.choice(_PLAIN_WORDS),
        "name": lambda: draw.choice(
            ["_".join(random_words()), draw.choice(["get", "_"]) + random_camel_case()]
        ),
        "Type": random_camel_case,
        "CONSTANT": lambda: "_".join(random_words()).upper(),
        "number": lambda: draw.choice(["%d", "0x%X", "0x%x"])
        % int(2 ** draw.uniform(0, 40)),
        "secret": lambda: draw.choice(_SECRET_NAMES),
        "SECRET": lambda: draw.choice(_SECRET_NAMES).upper(),
    }
    return re.sub(r"<(\w+)>", lambda match: generators[match[1]](), template)


def _random_string(
    draw: Random, alphabet: str, min_length: int, max_length: int = 0
) -> str:
    return "".join(
        draw.choices(alphabet, k=draw.randint(min_length, max_length or min_length))
    )


def _random_token(draw: Random) -> str:
    """Generate a secret that is recognizable from its format alone."""
    candidates = (
        draw.choice(_TOKEN_PREFIXES) + _random_string(draw, _ALPHANUMERIC, 20, 48),
        _random_string(draw, _ALPHANUMERIC, 24, 80),
        _random_string(draw, _ALPHANUMERIC + "+/", 32, 64)
        + draw.choice(["", "=", "=="]),
        "eyJ"
        + ".".join(_random_string(draw, _ALPHANUMERIC + "_", 18, 44) for _ in range(3)),
    )
    return draw.choice(candidates)


def _random_password(draw: Random) -> str:
    """Generate a secret that is recognizable only from its context."""
    candidates = (
        _random_string(draw, _ALPHANUMERIC, 8, 20),
        _random_string(draw, _HEX, 16, 64),
        draw.choice("!#-").join(
            _random_string(draw, _ALPHANUMERIC, 4, 8) for _ in range(2)
        ),
        _random_string(draw, string.ascii_lowercase, 5, 9).title()
        + _random_string(draw, string.digits, 1, 4),
    )
    return draw.choice(candidates)


def _random_hard_negative(draw: Random) -> str:
    words = draw.sample(_PLAIN_WORDS, draw.randint(2, 5))
    numbers = [
        _random_string(draw, string.digits, 1, 4) for _ in range(draw.randint(2, 4))
    ]
    candidates = (
        "-".join(_random_string(draw, _HEX, length) for length in (8, 4, 4, 4, 12)),
        _random_string(draw, _HEX, 7, 12),
        _random_string(draw, string.digits, 4, 20),
        draw.choice(".-:").join(numbers),
        _render_template(
            draw.choice(["<Type>", "<name>", "<CONSTANT>", "<name>.<Type>"]), draw
        ),
        _render_template(draw.choice(["<signs>", "<CONSTANT>!!"]), draw),
        draw.choice([str.lower, str.upper])(draw.choice(["_", ""]).join(words)),
        "https://example.com/" + "/".join(words) + f"?page={numbers[0]}",
        f"{words[0]}.{numbers[0]}@host{numbers[1]}.example.org",
    )
    return draw.choice(candidates)
