"""Regular expressions shared by every text job.

All patterns are written for Java's regex engine (Spark's ``rlike``, ``split``,
``regexp_*``).  ``\\w`` and ``\\W`` are never used: Java's default classes are
ASCII-only, while the word rules here are Unicode-wide.
"""

# A word character: any Unicode letter, any Unicode number, or underscore.
WORD_CLASS = r"\p{L}\p{N}_"

# A maximal run of non-word characters; word-count splitting cuts at these.
NONWORD = r"[^\p{L}\p{N}_]+"

# A maximal run of word characters; body-token splitting keeps these.
WORD_RUN = r"[\p{L}\p{N}_]+"

# A search token: a word run, optionally joined to more word runs by one of
# - . / and to digit-led runs by , or :, so "well-known", "1.3", "1,200" and
# "9:30" stay one token.  The last repeat is possessive: it never gives text back,
# so a token of very many parts needs no deep stack.
TOKEN = r"[\p{L}\p{N}_]+(?:[-./][\p{L}\p{N}_]+|[,:][0-9][\p{L}\p{N}_]*)*+"

# Characters deleted from body text: everything but word characters,
# whitespace and the pipe sign.
BODY_DROP = r"[^\p{L}\p{N}_\s|]"

# Characters deleted from stopword entries in the stripped list.
PUNCT = r"[^\p{L}\p{N}_\s]"

# One line end, and one line end at the very end of the text.
EOL = r"\r\n|\r|\n"
FINAL_EOL = r"(?:\r\n|\r|\n)\z"

# A run of non-whitespace characters: one query term.
NONSPACE = r"\S+"

# Everything up to the first line end: the query line of a query file.
FIRST_LINE = r"^[^\r\n]*"
