"""Hand-written signatures of licences, over lower-case words with one space between them."""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A signature: text that matches ``pattern`` gets ``label``.

    ``keyword`` is a word of every match.  Of detections that lie within each
    other, those of lower ``priority`` go.  Base rules always stay.
    """

    label: str
    keyword: str
    pattern: str
    priority: int
    base: bool


#: Every match of every rule holds one of these.
HINTS = ("licen", "cc", "creative commons", "public domain", "copyright", "this software", "permission notice",
         "no attribution", "proprietary and")

#: Phrases whose plain occurrence already names a licence.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Labels whose first word is also an ordinary word or name; by themselves they only count in "licensed under ...".
ORDINARY = {"apache", "artistic", "beerware", "elastic", "icu", "json", "latex", "proprietary", "public-domain", "python-2.0", "ruby",
            "unicode", "vim"}

#: Label, a word that every match holds, and the licence's title.  "version" may also be "v" or missing.
TITLES = """
0bsd              zero         (bsd zero clause|zero clause bsd) licen[cs]e
afl-2.1           academic     academic free licen[cs]e version 2 1
afl-3.0           academic     academic free licen[cs]e version 3 0
agpl-3.0          affero       (gnu )?affero general public licen[cs]e( version 3( 0)?)?
apache-1.1        apache       apache software licen[cs]e version 1 1
apache-2.0        apache       apache (software )?licen[cs]e version 2( 0)?
apsl-2.0          apple        apple public source licen[cs]e( version 2( 0)?)?
artistic-1.0      artistic     artistic licen[cs]e version 1( 0)?
artistic-2.0      artistic     artistic licen[cs]e version 2( 0)?
artistic          artistic     (perl )?artistic licen[cs]e
beerware          beerware     beerware licen[cs]e
beerware          beer         beer ware licen[cs]e
blueoak-1.0.0     oak          blue oak model licen[cs]e( version 1( 0)*)?
bsd-2-clause      bsd          (2 clause bsd|bsd 2 clause|simplified bsd) licen[cs]e
bsd-2-clause      freebsd      freebsd licen[cs]e
bsd-3-clause      bsd          (3 clause bsd|bsd 3 clause|new bsd|modified bsd|revised bsd) licen[cs]e
bsd-4-clause      bsd          (4 clause bsd|bsd 4 clause|original bsd) licen[cs]e
bsd               bsd          bsd (style )?licen[cs]e
bsl-1.0           boost        boost software licen[cs]e( version 1( 0)?)?
busl-1.1          business     business source licen[cs]e( version 1 1)?
cc-by-1.0         by           cc by( licen[cs]e)? version 1 0
cc-by-1.0         attribution  creative commons attribution( licen[cs]e)? version 1 0
cc-by-2.0         by           cc by version 2 0
cc-by-2.5         by           cc by version 2 5
cc-by-3.0         by           cc by version 3 0
cc-by-4.0         by           cc by version 4 0
cc-by-4.0         attribution  creative commons attribution version 4 0( international)?( public)?( licen[cs]e)?
cc-by-3.0         attribution  creative commons attribution version 3 0( unported)?( licen[cs]e)?
cc-by-nc-2.0      nc           cc by nc version 2 0
cc-by-nc-3.0      nc           cc by nc version 3 0
cc-by-nc-4.0      nc           cc by nc version 4 0
cc-by-nc-4.0      attribution  creative commons attribution non ?commercial version 4 0( international)?( public)?( licen[cs]e)?
cc-by-nc          nc           cc by nc
cc-by-nc-nd-3.0   nd           cc by nc nd version 3 0
cc-by-nc-nd-4.0   nd           cc by nc nd version 4 0
cc-by-nc-nd-4.0   attribution  creative commons attribution non ?commercial no ?derivatives version 4 0( international)?
cc-by-nc-nd       nd           cc by nc nd
cc-by-nc-sa-3.0   sa           cc by nc sa version 3 0
cc-by-nc-sa-4.0   sa           cc by nc sa version 4 0
cc-by-nc-sa-4.0   attribution  creative commons attribution non ?commercial share ?alike version 4 0( international)?
cc-by-nc-sa       sa           cc by nc sa
cc-by-nd-4.0      nd           cc by nd version 4 0
cc-by-nd          nd           cc by nd
cc-by-sa-2.5      sa           cc by sa version 2 5
cc-by-sa-3.0      sa           cc by sa version 3 0
cc-by-sa-4.0      sa           cc by sa version 4 0
cc-by-sa-4.0      attribution  creative commons attribution share ?alike version 4 0( international)?( public)?( licen[cs]e)?
cc-by-sa-3.0      attribution  creative commons attribution share ?alike version 3 0( unported)?( licen[cs]e)?
cc-by-sa          sa           cc by sa
cc0-1.0           cc0          cc0( version 1 0)?( universal)?
cddl-1.0          distribution common development and distribution licen[cs]e( version 1 0)?
cddl-1.1          distribution common development and distribution licen[cs]e version 1 1
cecill-2.1        cecill       cecill (free software )?licen[cs]e( agreement)?( version 2 1)?
cpal-1.0          attribution  common public attribution licen[cs]e( version 1 0)?
cpl-1.0           common       common public licen[cs]e( version 1 0)?
ecl-2.0           educational  educational community licen[cs]e( version 2 0)?
elastic-2.0       elastic      elastic licen[cs]e version 2( 0)?
epl-1.0           eclipse      eclipse public licen[cs]e version 1( 0)?
epl-2.0           eclipse      eclipse public licen[cs]e version 2( 0)?
epl               eclipse      eclipse public licen[cs]e
eupl-1.1          european     european union public licen[cs]e version 1 1
eupl-1.2          european     european union public licen[cs]e( version 1 2)?
gfdl-1.2          documentation  gnu free documentation licen[cs]e version 1 2
gfdl-1.3          documentation  gnu free documentation licen[cs]e version 1 3
gfdl              documentation  gnu free documentation licen[cs]e
gpl-1.0           gnu          gnu general public licen[cs]e version 1( 0)?
gpl-2.0           gnu          gnu general public licen[cs]e version 2( 0)?( only)?
gpl-2.0-or-later  gnu          gnu general public licen[cs]e version 2( 0)? or( at your option)? (any )?later( version)?
gpl-3.0           gnu          gnu general public licen[cs]e version 3( 0)?( only)?
gpl-3.0-or-later  gnu          gnu general public licen[cs]e version 3( 0)? or( at your option)? (any )?later( version)?
hpnd              historical   historical permission notice and disclaimer
icu               icu          icu licen[cs]e
ipl-1.0           ibm          ibm public licen[cs]e( version 1 0)?
isc               isc          isc licen[cs]e
json              json         json licen[cs]e
lgpl-2.0          library      gnu library general public licen[cs]e( version 2( 0)?)?
lgpl-2.1          lesser       gnu lesser general public licen[cs]e version 2 1
lgpl-3.0          lesser       gnu lesser general public licen[cs]e version 3( 0)?
lgpl              lesser       gnu lesser general public licen[cs]e
lppl-1.3c         latex        latex project public licen[cs]e( version 1 3c?)?
mit-0             mit          mit no attribution( licen[cs]e)?
mit               expat        expat licen[cs]e
mpl-1.0           mozilla      mozilla public licen[cs]e version 1 0
mpl-1.1           mozilla      mozilla public licen[cs]e version 1 1
mpl-2.0           mozilla      mozilla public licen[cs]e version 2( 0)?
mpl               mozilla      mozilla public licen[cs]e
ms-pl             microsoft    microsoft public licen[cs]e
ms-rl             microsoft    microsoft reciprocal licen[cs]e
mulan-psl-2.0     mulan        mulan permissive software licen[cs]e( version 2)?
ncsa              illinois     university of illinois (ncsa )?open source licen[cs]e
npl-1.1           netscape     netscape public licen[cs]e( version 1 1)?
odbl-1.0          database     open (data commons open )?database licen[cs]e( version 1 0)?
odc-by-1.0        commons      open data commons attribution licen[cs]e( version 1 0)?
ofl-1.1           font         (sil )?open font licen[cs]e( version 1 1)?
openssl           openssl      openssl licen[cs]e
osl-3.0           open         open software licen[cs]e( version 3 0)?
pddl-1.0          dedication   public domain dedication and licen[cs]e( version 1 0)?
php-3.01          php          php licen[cs]e( version 3 01)?
postgresql        postgresql   postgresql licen[cs]e
psf-2.0           python       python software foundation licen[cs]e( version 2)?
python-2.0        python       python licen[cs]e( version 2( 0)?)?
qpl-1.0           public       qt? public licen[cs]e( version 1 0)?
ruby              ruby         ruby licen[cs]e
sspl-1.0          server       server side public licen[cs]e( version 1)?
unicode           unicode      unicode (data files and software )?licen[cs]e( agreement)?
unlicense         unlicense    (the )?unlicense
upl-1.0           universal    universal permissive licen[cs]e( version 1 0)?
vim               vim          vim licen[cs]e
w3c               w3c          w3c software (notice and )?licen[cs]e
wtfpl             want         do what the fuck you want to public licen[cs]e( version 2)?
x11               x11          x11 licen[cs]e
zlib              zlib         zlib( libpng)? licen[cs]e
zpl-2.1           zope         zope public licen[cs]e( version 2 1)?
public-domain     domain       (dedicated|released|placed) (to|into|in) the public domain
mit               merge        to use copy modify merge publish distribute sublicense and or sell copies
bsd-2-clause      binary       redistributions in binary form must reproduce the above copyright notice
bsd-3-clause      endorse      may be used to endorse or promote products derived from this software
isc               hereby       permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
zlib              misrepresented  the origin of this software must not be misrepresented
proprietary       proprietary  proprietary and confidential
"""


def license_rules() -> list[Rule]:
    """All signatures: base phrases, titles, and for each label its identifier tag and its short name."""
    rules = [Rule(label, phrase.split()[-1], phrase, 1, True) for phrase, label in PHRASES.items()]
    for line in TITLES.strip().splitlines():
        label, keyword, pattern = line.split(None, 2)
        rules.append(Rule(label, keyword, pattern.replace(" version ", " (?:version |v ?|ver )?"), 2, False))
    titles = [r for r in rules if not r.base]
    for label in sorted({r.label for r in rules}):
        words = label.replace("-", " ").replace(".", " ")
        rules.append(Rule(label, "spdx", f"spdx license identifier {words}", 3, False))
        # "licensed under the artistic license 2.0" names that version alone
        longer = "|".join(r.pattern for r in titles if r.label != label and r.pattern.startswith(f"{words} "))
        name = f"(?!(?:{longer}) ){words}" if longer else words
        lead = "licen[cs]ed under(?: the| a| terms| of)*" if label in ORDINARY else "licen[cs]e[ds]?(?: under| is)?(?: the| terms| of)*"
        rules.append(Rule(label, words.split()[0], f"{lead} {name}",
                          2 if any(c.isdigit() for c in label) else 1, False))
    return rules
