"""Wording of common licenses, marked up for matching.

``[[ ... ]]`` encloses words that may be missing; ``{{n}}`` stands for up to n words that may be replaced,
such as the name of a copyright holder. Everything else must follow word for word; letter case, punctuation
and line breaks don't count.
"""

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this [[font]] software and associated
documentation files (the "[[Font]] Software"), to deal in the [[Font]] Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
[[Font]] Software, and to permit persons to whom the [[Font]] Software is furnished to do so, subject to the following
conditions:
The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in all
copies or substantial portions of the [[Font]] Software.
THE [[FONT]] SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND [[NONINFRINGEMENT]] [[NON-INFRINGEMENT]]. IN NO EVENT SHALL {{12}} BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE [[FONT]] SOFTWARE OR THE USE OR OTHER DEALINGS IN THE [[FONT]] SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {{12}} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {{12}} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
[[1.]] Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
[[2.]] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NAMES = """
[[3.]] Neither the name of {{12}} nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""

BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY {{12}} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {{12}} BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_2 = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this {{3}} except in compliance with the
License. You may obtain a copy of the License at {{1}}://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

MPL_2 = """
Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
with this file, You can obtain one at {{1}}://[[www.]]mozilla.org/MPL/2.0/.
"""

GNU_NOTICE = """
free software; you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software
Foundation[[; either]] version {version} of the License[[, or (at your option) any later version]].
{program} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
"""

COMMONS_CLAUSE = """
Without limiting other conditions in the License, the grant of rights under the License will not include, and the License
does not grant to you, the right to Sell the Software.
"""

CREATIVE_COMMONS = """
licensed under [[a]] [[the]] Creative Commons {name} [[4.0]] [[3.0]] [[2.5]] [[2.0]] [[1.0]] [[International]] [[Unported]]
[[Generic]] [[United States]] License
"""


def gnu_notice(name: str, version: str) -> str:
    return GNU_NOTICE.format(name=name, version=version, program="{{4}}")


def creative_commons(name: str) -> str:
    return CREATIVE_COMMONS.format(name=name)


# Each license has a label of its own.
TEMPLATES = {
    MIT: "mit",
    ISC: "isc",
    BSD_CONDITIONS + BSD_WARRANTY: "bsd-2-clause",
    BSD_CONDITIONS + BSD_NAMES + BSD_WARRANTY: "bsd-3-clause",
    APACHE_2: "apache-2",
    MPL_2: "mpl-2",
    gnu_notice("GNU General Public License", "2"): "gpl-2",
    gnu_notice("GNU General Public License", "3"): "gpl-3",
    gnu_notice("GNU Lesser General Public License", "2.1"): "lgpl-2.1",
    gnu_notice("GNU Lesser General Public License", "3"): "lgpl-3",
    gnu_notice("GNU Affero General Public License", "3"): "agpl-3",
    COMMONS_CLAUSE: "commons-clause",
    creative_commons("Attribution"): "cc-by",
    creative_commons("Attribution-ShareAlike"): "cc-by-sa",
    creative_commons("Attribution-NoDerivatives"): "cc-by-nd",
    creative_commons("Attribution-NonCommercial"): "cc-by-nc",
    creative_commons("Attribution-NonCommercial-ShareAlike"): "cc-by-nc-sa",
    creative_commons("Attribution-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
    "copyright {{6}} all rights reserved": "all-rights-reserved",
}
