"""Licence text templates used by the scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A reference text and its licence label. A span matches if it has at least `min_coverage` of the words, in order.

    A `min_coverage` of 1 requires the exact phrase, with no inserted words.
    """

    name: str
    label: str
    text: str
    min_coverage: float = 0.7


def exact_phrase_template(text: str, label: str) -> Template:
    return Template(text, label, text, min_coverage=1.0)


# The names of the most common licences.
LICENSE_NAME_TEMPLATES = (
    exact_phrase_template("gnu general public license", "gpl"),
    exact_phrase_template("apache license", "apache"),
    exact_phrase_template("cc by", "cc-by"),
    exact_phrase_template("mit license", "mit"),
)

# Additional licence names, plus the standard notices and grants of public licences.
ADDITIONAL_TEMPLATES = (
    exact_phrase_template("gnu lesser general public license", "lgpl"),
    exact_phrase_template("gnu affero general public license", "agpl"),
    exact_phrase_template("mozilla public license", "mpl"),
    exact_phrase_template("creative commons attribution", "cc-by"),
    exact_phrase_template("cc by nc", "cc-by-nc"),
    exact_phrase_template("cc by nd", "cc-by-nd"),
    exact_phrase_template("cc by sa", "cc-by-sa"),
    exact_phrase_template("all rights reserved", "all-rights-reserved"),
    Template(
        "apache notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    Template(
        "mit grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    Template(
        "bsd grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
    ),
    Template(
        "isc grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "mpl notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense grant",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary",
    ),
)

TEMPLATES = LICENSE_NAME_TEMPLATES + ADDITIONAL_TEMPLATES
