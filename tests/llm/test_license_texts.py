"""Whole license texts get their own label; the same texts with altered wording get none."""

import re

import pytest

from basketlake.llm.license_scan import scan_licenses
from basketlake.llm.license_texts import TEMPLATES

# The texts as they stand in source files.
MIT_FILE = """/* Copyright (c) 2021 Example Authors
 *
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
 * copies of the Software, and to permit persons to whom the Software is
 * furnished to do so, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be included in all
 * copies or substantial portions of the Software.
 *
 * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
 * IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
 * FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
 * AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
 * LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
 * OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
 * SOFTWARE. */
int main() { return 0; }"""
AGPL_FILE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Affero General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU Affero General Public License for more details."""


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r.labels for r in scan_licenses(docs).orderBy("doc_id").collect()]


def test_license_texts_in_files(spark):
    sold = MIT_FILE.replace("any person obtaining", "any person obtaining, for non-commercial use only,")
    # The made-up condition stands between the two that the license has.
    good = MIT_FILE.replace("THE SOFTWARE IS PROVIDED", "The Software shall be used on weekdays.\n * THE SOFTWARE IS PROVIDED")
    assert labels(spark, [MIT_FILE, sold, good, AGPL_FILE, AGPL_FILE.replace("Affero ", ""),
                          AGPL_FILE.replace("Affero", "Lesser"), f"{MIT_FILE}\n{AGPL_FILE}"]) == [
        "mit", "", "", "agpl-3", "gpl-3", "lgpl-3", "agpl-3,mit"]


def filled(template):
    """The wording of a template without its optional parts, and a name wherever words are replaceable."""
    return re.sub(r"\{\{\d+\}\}", "Example", re.sub(r"\[\[.*?\]\]", " ", template, flags=re.S))


def altered(words, change):
    at = next(k for k in range(len(words) // 2, len(words)) if words[k].isalpha() and "Example" not in words[k - 1:k + 2])
    return {"word added": [*words[:at], "seldom", *words[at:]], "word missing": words[:at] + words[at + 1:],
            "end missing": words[:-1]}[change]


def test_complete_wording_gets_its_label(spark):
    assert labels(spark, [filled(template) for template in TEMPLATES]) == list(TEMPLATES.values())


@pytest.mark.parametrize("change", ["word added", "word missing", "end missing"])
def test_altered_wording_gets_no_label(spark, change):
    licenses = [filled(template).split() for template, label in TEMPLATES.items() if label != "all-rights-reserved"]
    got = labels(spark, [" ".join(altered(words, change)) for words in licenses])
    assert set(got) <= {"", "apache-2"}   # its name alone is a phrase that counts
