"""Plain-Python statements of the parsing and segmentation rules, for brute-force checks."""

from __future__ import annotations

import math
import re

_DEC = re.compile(r"[ \t\n\x0b\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*")
_INT = re.compile(r"[ \t\n\x0b\f\r]*[+-]?[0-9]+[ \t\n\x0b\f\r]*")
_WS = " \t\n\x0b\f\r"


def java_split(s: str, sep: str) -> list[str]:
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def price(s: str):
    if s is None or not _DEC.fullmatch(s):
        return None
    v = float(s.strip(_WS))
    return v if math.isfinite(v) else None


def count(s: str):
    if s is None or not _INT.fullmatch(s):
        return None
    v = int(s.strip(_WS))
    return v if -(2**63) <= v < 2**63 else None


def strict(line: str):
    f = java_split(line, ",")
    if len(f) != 6:
        return None
    return (f[0], f[1], f[2], price(f[3]), count(f[4]), count(f[5]))


def lenient(line: str):
    f = java_split(line, ",")
    if len(f) < 6:
        return None
    return (f[0], ",".join(f[1:-4]), f[-4], price(f[-3]), count(f[-2]), count(f[-1]))


def province(address: str) -> str:
    if "内蒙古" in address:
        return address.split("区", 1)[0] + "区"
    return address.split("省", 1)[0] + "省"


def segment(title: str, lexicon: dict[str, str]) -> list[tuple[str, str]]:
    longest = max((len(w) for w in lexicon), default=0)
    out, i = [], 0
    while i < len(title):
        ch = title[i]
        if ch in _WS:
            i += 1
            continue
        word = next((title[i:i + n] for n in range(min(longest, len(title) - i), 0, -1) if title[i:i + n] in lexicon), None)
        if word is not None:
            out.append((word, lexicon[word]))
        elif re.match(r"[A-Za-z]", ch):
            word = re.match(r"[A-Za-z]+", title[i:]).group(0)
            out.append((word, "en"))
        elif re.match(r"[0-9]", ch):
            word = re.match(r"[0-9]+", title[i:]).group(0)
            out.append((word, "m"))
        else:
            word = ch
            out.append((word, "null"))
        i += len(word)
    return out
