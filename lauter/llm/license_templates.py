"""Licence names and standard notices used as templates for licence detection."""

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

# After lowercasing A-Z, every non-alphanumeric ASCII character is a word separator.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
WORD_PATTERN = f"[^{SEPARATORS}]+"


def tokenize(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


@dataclass(frozen=True)
class Template:
    """A phrase or notice that identifies a licence.

    A phrase must match as consecutive words. A notice may be reworded or incomplete, but must
    contain its `key_words`, which distinguish it from similar notices of other licences.
    """

    label: str
    text: str
    is_phrase: bool = False
    key_words: str = ""


def phrase_template(label: str, text: str) -> Template:
    return Template(label, text, is_phrase=True)


def notice_template(label: str, key_words: str, text: str) -> Template:
    return Template(label, text, key_words=key_words)


# The names of the four most common licences.
COMMON_NAMES = (
    phrase_template("gpl", "GNU General Public License"),
    phrase_template("apache", "Apache License"),
    phrase_template("cc-by", "CC BY"),
    phrase_template("mit", "MIT License"),
)

# Additional licence names and usage restrictions.
FURTHER_NAMES = (
    phrase_template("agpl", "GNU Affero General Public License"),
    phrase_template("all-rights-reserved", "All rights reserved"),
    phrase_template("bsd", "BSD License"),
    phrase_template("cc-by", "Creative Commons Attribution"),
    phrase_template("cc-by-nc", "CC BY-NC"),
    phrase_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    phrase_template("cc-by-nd", "CC BY-ND"),
    phrase_template("cc-by-sa", "CC BY-SA"),
    phrase_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    phrase_template("cc0", "CC0 1.0"),
    phrase_template("lgpl", "GNU Lesser General Public License"),
    phrase_template("mpl", "Mozilla Public License"),
)

# The opening words of each licence's standard notice.
NOTICES = (
    notice_template(
        "apache",
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    notice_template(
        "bsd",
        "redistribution binary",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    notice_template(
        "gnu",
        "GNU",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    notice_template(
        "isc",
        "permission fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    notice_template(
        "mit",
        "permission charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    notice_template(
        "mpl",
        "Mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    notice_template(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (*COMMON_NAMES, *FURTHER_NAMES, *NOTICES)
