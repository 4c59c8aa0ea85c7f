"""Generate synthetic credentials and hard negatives to inject into real text as labeled examples.

A corpus contains few secrets and no labels, and a tagger trained only on regex matches would not
generalize beyond them. All values are randomly generated; none is a real credential.
"""

from __future__ import annotations

import re
import string
from random import Random

ALPHANUMERIC = string.ascii_letters + string.digits
# Base16, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    ALPHANUMERIC,
    ALPHANUMERIC + "+/",
    ALPHANUMERIC + "-_",
)
SECRET_NAMES = """
    password passwd pwd passphrase secret token key api_key apikey access_key private_key
    client_secret auth credential bearer authorization signature session
""".split()
PASSWORD_NAMES = "password passwd pwd pass passphrase secret".split()
NON_SECRET_NAMES = """
    name version date path url host port user id title size phone file class type mode format
    encoding value request uuid trace chars
""".split()
DIGEST_NAMES = "sha1 sha256 md5 commit checksum digest hash etag revision".split()
URL_SCHEMES = "http https ftp postgres mysql redis amqp".split()
# Assignment syntaxes found in code, config files, command lines and prose.
ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{} = '{}'",
    '{}="{}"',
    "{}: '{}'",
    "{} = {}",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "--{} {}",
    "{} {}",
    "{} is {}.",
    "?{}={}&",
)
# Placeholders in the templates below: 9 is a digit, H is a hex digit, w, W and U are words in
# lower, title and upper case, and N is a setting name (secret or non-secret).
PASSWORD_TEMPLATES = (
    "w w9 w99 W99 W9999 ww WW WW9 w_w99 w_9 W_9 wW wW99 w-w-w W99! W9w9 w999w".split()
)
# Negative examples: non-secret values, and code that handles secrets without containing any.
HARD_NEGATIVE_TEMPLATES = """
    9999-99-99 9999-99-99T99:99:99 9.99.9 v9.9.99-rc9 999.99.999.9 9999999999999999 999-999-9999
    9999-9999-9999-9999 99999 w w9 w99 w_w w_w_w9 w-w-99 wWW WWW WW9 U_U U_U_U ${U} <w_w> xxxxxxxx
    ******** w.w() w.w.W /w/w/w9.w https://w.w/w/9999 w.99@w9.w.w _w__w __w__ W9W w9w_w U9_U99
    U99 Uv9 HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH HHHHHHHH-HHHH-4HHH-aHHH-HHHHHHHHHHHH 0xHHHHHHHH
    0xHHHH 0xHHHHHHHHHHHHHHHH 9.9999999999999999 9.999999999e-99
    WWWWW UWW WUW UUU_U_U_U w.w.WWW w.U_U9_U
    w99_w9_w W_W99W 99999999T999999 w://w.w:9999/w https://w.w.w/w/w9999/w-w/W_W9.w?w=99 a-zA-Z0-9_
    ---------------- ================ +---+---+ w9.w9.w9 W/9.9 w-9.9.9-w99_99.w ww Ww9
    w! W!! U!! w/w-w w/w+w w-w-w-w --w-w W/WW.w WW_WWW W99_WW U9U9 9.9999E+99999999 Uv9W.w9_w
    WWW WWWW WWW WWWW wW wWW _UW.U_Uv99 WU/W99 w9w-w.w W/_w/W_W_U9.w /w/w9w9w 0xHHHHHHHHHHHHHHHH
""".split()
STATEMENT_TEMPLATES = """
    N = N|N = w(N, w=99)|N = None|N = ""|self.N = N|self._w_N = w.W(N)|N, w = w.w(':')|w = "w"
    w_w = 'w w w'|U_U = 99|U = w.w(r'[a-z]+')|def w_w(self, N, N=None):|class WW(w.WW):
    if N == 'w' and not w:|return w[N]|for N in w:|from w.w import WW, w_w|N = w.get("U_N")
    w(N=N, w=True)|N = w["N"]|raise WW("w N %r" % N)|# W w N w, w N.|{'w': 9, "w_w": 'W'}
    const wW = N => w.wW();|N += 9|N: str|w.w9_w9(w9, w99)
"""


def generate_secret_snippet(rng: Random) -> tuple[str, str, str]:
    """Generate a random credential and its context as ``(prefix, credential, suffix)``."""
    if rng.random() < 0.4:
        return _generate_password_snippet(rng)
    has_secret_name = rng.random() < 0.6
    length = rng.randint(12 if has_secret_name else 20, 48)
    value = "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=length))
    if rng.random() < 0.3:
        issuer = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 5)))
        value = issuer + rng.choice(["_", "-", "_live_", "."]) + value
    value += rng.choice(["", "", "", "", "=", "=="])
    # A long key is recognizable on its own, so it can have an arbitrary name or no name.
    names = SECRET_NAMES if has_secret_name else _generate_random_words(rng, 3, 9)
    prefix, suffix = (
        _generate_assignment(rng, names)
        if has_secret_name or rng.random() < 0.5
        else ("", "")
    )
    return prefix, value, suffix


def generate_non_secret_snippet(rng: Random, words: list[str]) -> str:
    """Generate a non-secret setting, identifier, digest or code snippet from ``words`` or random words."""
    roll = rng.random()
    words = rng.choice(
        [words, _generate_random_words(rng, 2, 6), _generate_random_words(rng, 3, 13)]
    )
    if roll < 0.35:
        lines = rng.choices(re.split(r"\||\n *", STATEMENT_TEMPLATES.strip()), k=3)
        return "".join(f"\n    {_fill_template(line, rng, words)}" for line in lines)
    if roll < 0.42:
        digest = _fill_template("H" * rng.choice([8, 32, 40, 64]), rng, words)
        return digest.join(_generate_assignment(rng, DIGEST_NAMES))
    value = _fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng, words)
    if roll < 0.45:
        alphabets = [
            string.ascii_uppercase,
            string.ascii_lowercase,
            string.digits,
            "abcdef",
            "ABCDEF",
        ]
        value = "".join(rng.sample(alphabets, rng.randint(1, 3)))
    if rng.random() < 0.5:
        return value
    non_password_names = [name for name in SECRET_NAMES if name not in PASSWORD_NAMES]
    is_placeholder = not value[0].isalnum() or len(set(value)) == 1
    names = (
        SECRET_NAMES
        if is_placeholder
        else rng.choice([non_password_names, NON_SECRET_NAMES, words])
    )
    return value.join(_generate_assignment(rng, names))


def _generate_password_snippet(rng: Random) -> tuple[str, str, str]:
    """Generate a word-like password in an assignment or URL, since only context identifies it."""
    words = _generate_random_words(rng, 4, 9)
    value = _fill_template(rng.choice(PASSWORD_TEMPLATES), rng, words)
    if rng.random() < 0.35:
        host = _fill_template(
            rng.choice(["@w.w/w", "@w:9999/w", "@99.9.9.9", "@w"]), rng, words
        )
        return f"{rng.choice(URL_SCHEMES + words)}://{rng.choice(words)}:", value, host
    quoted_templates = [
        template for template in ASSIGNMENT_TEMPLATES if re.search("[\"']", template)
    ]
    prefix, suffix = _generate_assignment(rng, PASSWORD_NAMES, quoted_templates)
    return prefix, value, suffix


def _generate_random_words(rng: Random, min_length: int, max_length: int) -> list[str]:
    lengths = range(min_length, max_length + 1)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]


def _fill_template(template: str, rng: Random, words: list[str]) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "H": lambda: rng.choice(KEY_ALPHABETS[0]),
        "w": lambda: rng.choice(words).lower(),
        "W": lambda: rng.choice(words).title(),
        "U": lambda: rng.choice(words).upper(),
        "N": lambda: rng.choice(SECRET_NAMES + PASSWORD_NAMES + NON_SECRET_NAMES),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _generate_assignment(
    rng: Random, names: list[str], templates=ASSIGNMENT_TEMPLATES
) -> list[str]:
    name = rng.choice(["", "", "", "db_", "my_"]) + rng.choice(names)
    name = rng.choice([str.lower, str.lower, str.upper, str.title])(name)
    return rng.choice(templates).format(name, "{}").split("{}")
