"""Regular expressions used by the extractors, in Java syntax.

Python's ``re`` treats ``\\w``, ``\\d`` and ``\\s`` as Unicode classes while Java's are ASCII, so
the Unicode classes are spelled out. Repetitions are possessive (``++``) so that a single
20,000-character token neither backtracks nor recurses deeply in the JVM regex engine.
"""

# A word character as Python's str regexes see it: any letter, any number, or '_'.
WORD = r"[\p{L}\p{N}_]"
# Characters Python's str.isspace() accepts (used inside a bracket expression).
SPACE_CHARS = r"\p{Z}\x09-\x0d\x1c-\x1f\x85"

# Collector URL form: scheme and host only ('-', '.', word characters or %XX escapes).
URL_ORIGIN = r"https?://(?:[-.\p{L}\p{N}_]++|%[\p{Nd}a-fA-F]{2})++"
# Analyser URL form: '!' and the ASCII range '$'..'_' plus 'a'..'z', i.e. path and query too.
URL_FULL = r"https?://[!$-_a-z]++"

# Dotted quad with 1-3 digits per part, not glued to word characters.
IPV4 = r"(?<![\p{L}\p{N}_])(?:\p{Nd}{1,3}\.){3}\p{Nd}{1,3}(?![\p{L}\p{N}_])"
# A valid IPv4 address: ASCII parts 0-255 without leading zeros.
IPV4_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_VALID = r"^" + IPV4_OCTET + r"(?:\." + IPV4_OCTET + r"){3}$"
# Full eight-group IPv6 form; compressed '::' forms are not recognised.
IPV6 = r"(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"

# MD5 / SHA-1 / SHA-256 shaped hex runs with word boundaries on both sides.
_HASH_EDGE_L = r"(?<![\p{L}\p{N}_])"
_HASH_EDGE_R = r"(?![\p{L}\p{N}_])"
HASH_ANY = _HASH_EDGE_L + r"(?:[a-fA-F0-9]{64}|[a-fA-F0-9]{40}|[a-fA-F0-9]{32})" + _HASH_EDGE_R
HASH_MD5 = _HASH_EDGE_L + r"[a-fA-F0-9]{32}" + _HASH_EDGE_R
HASH_SHA1 = _HASH_EDGE_L + r"[a-fA-F0-9]{40}" + _HASH_EDGE_R
HASH_SHA256 = _HASH_EDGE_L + r"[a-fA-F0-9]{64}" + _HASH_EDGE_R

# A channel handle: ASCII letter, 3-30 word characters, then an ASCII letter or a digit.
HANDLE = r"[a-zA-Z][\p{L}\p{N}_]{3,30}[a-zA-Z\p{Nd}]"
HANDLE_ANCHORED = r"^" + HANDLE + r"$"
# The three mention forms, each captured in group 1.
MENTION_TME = r"t\.me/(" + HANDLE + r")"
MENTION_AT = r"@(" + HANDLE + r")"
MENTION_TELEGRAM_ME = r"telegram\.me/(" + HANDLE + r")"

# Text normalisation for clustering.
URLISH = r"(?:http|www)[^" + SPACE_CHARS + r"]++"
NONWORD = r"[^\p{L}\p{N}_" + SPACE_CHARS + r"]++"
STRIP = r"^[" + SPACE_CHARS + r"]++|[" + SPACE_CHARS + r"]++$"
WHITESPACE_RUN = r"[" + SPACE_CHARS + r"]++"

# Collector batch dates.
DATE_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Configured-link cleaning (the collector's clean_link helper).
BARE_NAME = r"^[a-zA-Z0-9_]{5,}$"
TME_LINK = r"t\.me/(?:joinchat/)?([a-zA-Z0-9_-]+)"

# Terms for TF-IDF: maximal runs of two or more word characters.
TERM = r"[\p{L}\p{N}_]{2,}+"
