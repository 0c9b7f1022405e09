"""Character scanners that find in a text what the extractors should find."""

import ipaddress
import string

LETTERS = set(string.ascii_letters)
HEX = set(string.hexdigits)


def is_word(c):
    return c.isalnum() or c == "_"


def run_length(t, at, allowed, most=None):
    end = at
    while end < len(t) and allowed(t[end]) and (most is None or end - at < most):
        end += 1
    return end - at


def scan(t, match):
    """What ``match(at)`` accepts from left to right; it gives the end of a find, or None."""
    at, found = 0, []
    while at < len(t):
        end = match(at)
        if end is None:
            at += 1
        else:
            found.append(t[at:end])
            at = end
    return found


def parts(t, at, number, mark, allowed, most):
    """The end of ``number`` runs of at most ``most`` characters, parted by ``mark``."""
    for i in range(number):
        n = run_length(t, at, allowed, most)
        at += n
        if not n or (i < number - 1 and t[at : at + 1] != mark):
            return None
        at += i < number - 1
    return at


def quads(t):
    def match(at):
        if at and is_word(t[at - 1]):
            return None
        end = parts(t, at, 4, ".", str.isdecimal, 3)
        return None if end is None or (end < len(t) and is_word(t[end])) else end

    return scan(t, match)


def addresses(t):
    found = quads(t) + scan(t, lambda at: parts(t, at, 8, ":", HEX.__contains__, 4))
    valid = []
    for one in found:
        try:
            ipaddress.ip_address(one)
            valid.append(one)
        except ValueError:
            continue
    return valid


def hashes(t):
    """Words of 32, 40 or 64 hex digits, in this order of lengths."""
    found = "".join(c if is_word(c) else " " for c in t).split()
    return [w for n in (32, 40, 64) for w in found if len(w) == n and set(w) <= HEX]


def origins(t):
    def match(at):
        start = next((at + len(s) for s in ("http://", "https://") if t.startswith(s, at)), None)
        if start is None:
            return None
        end = start
        while end < len(t):
            if is_word(t[end]) or t[end] in "-.":
                end += 1
            elif t[end] == "%" and len(t) >= end + 3 and {t[end + 1], t[end + 2]} <= HEX:
                end += 3
            else:
                break
        return end if end > start else None

    return scan(t, match)


def mentions(t):
    """Distinct handles of 5 to 32 characters after a mention mark, sorted."""
    found = set()
    for mark in ("t.me/", "@", "telegram.me/"):
        at = t.find(mark)
        while at >= 0:
            start = at + len(mark)
            length = run_length(t, start, is_word, 32) if t[start : start + 1] in LETTERS and start < len(t) else 0
            while length >= 5 and not (t[start + length - 1] in LETTERS or t[start + length - 1].isdecimal()):
                length -= 1
            if length >= 5:
                found.add("@" + t[start : start + length])
            at = t.find(mark, start + (length if length >= 5 else 0))
    return sorted(found)


def urls(t):
    """Origins with path and query: ASCII from ``$`` to ``_``, ``!`` and small letters go on."""
    def match(at):
        start = next((at + len(s) for s in ("http://", "https://") if t.startswith(s, at)), None)
        length = 0 if start is None else run_length(t, start, lambda c: c == "!" or "$" <= c <= "_" or "a" <= c <= "z")
        return start + length if length else None

    return scan(t, match)


def everything(t):
    return {"origins": origins(t), "full": urls(t), "valid": addresses(t), "cand": quads(t), "hc": hashes(t), "mentions": mentions(t)}
