"""Signature rules for licence and rights notices.

One rule per line: label | rank | gate words | regular expression.  Rules match
lower-case words joined by single blanks ("apache license version 2 0").  A rule
runs only on texts that contain all of its gate words.  Rank 1 is licence text or
an exact identifier, 2 a named version, 3 a family name, 4 a general notice.
"""

RULES = r"""
cc-by | 3 | cc by | cc by
gpl | 3 | general public license | general public license
reserved | 4 | all rights reserved | all rights reserved
cc-by-4.0 | 1 | cc by 4 | cc by 4(?: 0)?
cc-by-3.0 | 1 | cc by 3 | cc by 3(?: 0)?
cc-by-2.5 | 1 | cc by 2 5 | cc by 2 5
cc-by-2.0 | 1 | cc by 2 0 | cc by 2 0
cc-by-sa-4.0 | 1 | cc by sa 4 | cc by sa 4(?: 0)?
cc-by-sa-3.0 | 1 | cc by sa 3 | cc by sa 3(?: 0)?
cc-by-sa-2.5 | 1 | cc by sa 2 5 | cc by sa 2 5
cc-by-sa | 2 | cc by sa | cc by sa
cc-by-nc-4.0 | 1 | cc by nc 4 | cc by nc 4(?: 0)?
cc-by-nc-3.0 | 1 | cc by nc 3 | cc by nc 3(?: 0)?
cc-by-nc | 2 | cc by nc | cc by nc
cc-by-nd-4.0 | 1 | cc by nd 4 | cc by nd 4(?: 0)?
cc-by-nd-3.0 | 1 | cc by nd 3 | cc by nd 3(?: 0)?
cc-by-nd | 2 | cc by nd | cc by nd
cc-by-nc-sa-4.0 | 1 | cc by nc sa 4 | cc by nc sa 4(?: 0)?
cc-by-nc-sa-3.0 | 1 | cc by nc sa 3 | cc by nc sa 3(?: 0)?
cc-by-nc-sa | 2 | cc by nc sa | cc by nc sa
cc-by-nc-nd-4.0 | 1 | cc by nc nd 4 | cc by nc nd 4(?: 0)?
cc-by-nc-nd-3.0 | 1 | cc by nc nd 3 | cc by nc nd 3(?: 0)?
cc-by-nc-nd | 2 | cc by nc nd | cc by nc nd
cc0-1.0 | 1 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | 2 | creative commons zero | creative commons zero
cc0-1.0 | 1 | creativecommons publicdomain zero | creativecommons org publicdomain zero(?: 1 0)?
cc-pdm-1.0 | 1 | creativecommons publicdomain mark | creativecommons org publicdomain mark(?: 1 0)?
cc-by | 1 | creativecommons licenses by | creativecommons org licenses by(?= [0-9])
cc-by-sa | 1 | creativecommons licenses by sa | creativecommons org licenses by sa
cc-by-nc | 1 | creativecommons licenses by nc | creativecommons org licenses by nc(?= [0-9])
cc-by-nd | 1 | creativecommons licenses by nd | creativecommons org licenses by nd
cc-by-nc-sa | 1 | creativecommons licenses by nc sa | creativecommons org licenses by nc sa
cc-by-nc-nd | 1 | creativecommons licenses by nc nd | creativecommons org licenses by nc nd
cc-by | 2 | creative commons attribution | creative commons attribution(?: [0-9] [0-9])?(?: international| unported| generic)?(?: license)?
cc-by-sa | 2 | creative commons attribution | creative commons attribution share ?alike(?: [0-9] [0-9])?(?: international| unported)?(?: license)?
cc-by-nc | 2 | creative commons attribution | creative commons attribution non ?commercial(?: [0-9] [0-9])?(?: international| unported)?(?: license)?
cc-by-nd | 2 | creative commons attribution | creative commons attribution no ?deriv(?:ative|ativework)?s?(?: [0-9] [0-9])?(?: license)?
cc-by-nc-sa | 2 | creative commons attribution | creative commons attribution non ?commercial share ?alike(?: [0-9] [0-9])?(?: license)?
cc-by-nc-nd | 2 | creative commons attribution | creative commons attribution non ?commercial no ?deriv(?:ative|ativework)?s?(?: [0-9] [0-9])?(?: license)?
creative-commons | 3 | creative commons | (?:a )?creative commons license
creative-commons | 4 | creative commons | creative commons
gpl-3.0 | 1 | gnu general public license 3 | gnu general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? 3(?: 0)?
gpl-2.0 | 1 | gnu general public license 2 | gnu general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? 2(?: 0)?
gpl-1.0 | 1 | gnu general public license 1 | gnu general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? 1(?: 0)?
gpl | 2 | gnu general public license | (?:the )?gnu general public license
gpl-3.0 | 2 | gplv3 | gplv3\+?
gpl-2.0 | 2 | gplv2 | gplv2\+?
gpl-3.0-only | 1 | gpl 3 0 only | gpl 3 0 only
gpl-3.0-or-later | 1 | gpl 3 0 or later | gpl 3 0 or later
gpl-2.0-only | 1 | gpl 2 0 only | gpl 2 0 only
gpl-2.0-or-later | 1 | gpl 2 0 or later | gpl 2 0 or later
gpl-3.0 | 2 | gpl | gpl (?:version |v )?3(?: 0)?
gpl-2.0 | 2 | gpl | gpl (?:version |v )?2(?: 0)?
gpl | 1 | gnu org licenses gpl | gnu org licenses gpl(?: [0-9] [0-9])?(?: html| txt)?
gpl | 1 | free redistribute modify terms | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl-2.0-classpath | 1 | classpath exception | (?:with )?(?:the )?classpath exception(?: 2 0)?
lgpl-3.0 | 1 | gnu lesser general public license 3 | gnu lesser general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? 3(?: 0)?
lgpl-2.1 | 1 | gnu lesser general public license 2 1 | gnu lesser general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? 2 1
lgpl-2.0 | 1 | gnu library general public license | gnu library general public license(?:(?: version| v)? 2(?: 0)?)?
lgpl | 2 | lesser general public license | (?:gnu )?lesser general public license
lgpl-3.0 | 2 | lgplv3 | lgplv3
lgpl-2.1 | 2 | lgplv2 | lgplv2(?: 1)?
lgpl-3.0 | 1 | lgpl 3 0 | lgpl 3 0(?: only| or later)?
lgpl-2.1 | 1 | lgpl 2 1 | lgpl 2 1(?: only| or later)?
lgpl | 3 | lgpl | lgpl
agpl-3.0 | 1 | gnu affero general public license | gnu affero general public license(?:(?: version| v)? 3(?: 0)?)?
agpl-3.0 | 2 | agplv3 | agplv3
agpl-3.0 | 1 | agpl 3 0 | agpl 3 0(?: only| or later)?
agpl | 3 | agpl | agpl
gfdl-1.3 | 1 | gnu free documentation license 1 3 | gnu free documentation license(?: version)? 1 3
gfdl-1.2 | 1 | gnu free documentation license 1 2 | gnu free documentation license(?: version)? 1 2
gfdl | 2 | free documentation license | (?:gnu )?free documentation license
gfdl | 3 | gfdl | gfdl
apache-2.0 | 1 | apache license 2 | apache license(?: version)? 2(?: 0)?
apache-2.0 | 1 | apache org licenses license 2 0 | apache org licenses license 2 0(?: txt| html)?
apache-2.0 | 1 | apache 2 0 | apache 2 0
apache-2.0 | 1 | license file except compliance | you may not use this file except in compliance with the license
apache-1.1 | 1 | apache license 1 1 | apache (?:software )?license(?: version)? 1 1
apache-1.0 | 1 | apache license 1 0 | apache (?:software )?license(?: version)? 1 0
apache | 3 | apache license | (?:the )?apache (?:software )?license
mit | 1 | permission hereby granted charge obtaining | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | 1 | copyright notice permission notice included | the above copyright notice and this permission notice shall be included in all copies
mit | 2 | mit license | (?:the )?(?:x11 )?mit license
mit | 2 | licensed under mit | licensed under (?:the )?mit
mit | 1 | opensource org licenses mit | opensource org licenses mit(?: license)?(?: php)?
mit | 2 | expat license | expat license
mit-0 | 1 | mit no attribution | mit no attribution
x11 | 2 | x11 license | x11 license
bsd | 1 | redistribution use source binary forms | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | 1 | neither name contributors endorse | neither the name of .{1,120}? nor the names of its contributors may be used to endorse
bsd-3-clause | 1 | bsd 3 clause | bsd 3 clause(?: license)?
bsd-2-clause | 1 | bsd 2 clause | bsd 2 clause(?: license)?
bsd-4-clause | 1 | bsd 4 clause | bsd 4 clause(?: license)?
bsd-4-clause | 1 | advertising materials mentioning features | all advertising materials mentioning features or use of this software
bsd-3-clause | 2 | 3 clause bsd | 3 clause bsd(?: license)?
bsd-2-clause | 2 | 2 clause bsd | 2 clause bsd(?: license)?
bsd-3-clause | 2 | bsd license | (?:new|revised|modified) bsd license
bsd-3-clause | 2 | modified bsd license | modified bsd license
bsd-2-clause | 2 | simplified bsd license | simplified bsd license
bsd-2-clause | 2 | freebsd license | freebsd license
0bsd | 1 | zero clause bsd | (?:bsd )?zero clause bsd(?: license)?
0bsd | 1 | 0bsd | 0bsd
bsd | 3 | bsd license | (?:the )?bsd(?: style)? license
isc | 1 | permission use copy modify distribute purpose fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | 2 | isc license | isc license
mpl-2.0 | 1 | mozilla public license 2 0 | mozilla public license(?: v| version)? 2 0
mpl-1.1 | 1 | mozilla public license 1 1 | mozilla public license(?: v| version)? 1 1
mpl-1.0 | 1 | mozilla public license 1 0 | mozilla public license(?: v| version)? 1 0
mpl-2.0 | 1 | mozilla org mpl 2 0 | mozilla org mpl 2 0
mpl-2.0 | 1 | mpl 2 0 | mpl 2 0
mpl | 3 | mozilla public license | mozilla public license
epl-2.0 | 1 | eclipse public license 2 0 | eclipse public license(?: v| version)? 2 0
epl-1.0 | 1 | eclipse public license 1 0 | eclipse public license(?: v| version)? 1 0
epl-2.0 | 1 | epl 2 0 | epl 2 0
epl-1.0 | 1 | epl 1 0 | epl 1 0
epl | 3 | eclipse public license | eclipse public license
edl-1.0 | 2 | eclipse distribution license | eclipse distribution license(?:(?: v| version)? 1 0)?
cddl-1.0 | 1 | common development distribution license | common development and distribution license(?:(?: v| version)? 1 0)?
cddl-1.1 | 1 | common development distribution license 1 1 | common development and distribution license(?: v| version)? 1 1
cddl | 3 | cddl | cddl(?: 1 [01])?
cpl-1.0 | 1 | common public license | common public license(?:(?: v| version)? 1 0)?
ipl-1.0 | 2 | ibm public license | ibm public license(?:(?: v| version)? 1 0)?
eupl-1.2 | 1 | eupl 1 2 | eupl(?: v)? 1 2
eupl-1.1 | 1 | eupl 1 1 | eupl(?: v)? 1 1
eupl | 2 | european union public | european union public licen[cs]e
osl-3.0 | 1 | open software license 3 0 | open software license(?: v| version)? 3 0
osl | 3 | open software license | open software license
afl-3.0 | 1 | academic free license 3 0 | academic free license(?: v| version)? 3 0
afl | 3 | academic free license | academic free license
artistic-2.0 | 1 | artistic license 2 0 | artistic license(?: v| version)? 2 0
artistic-1.0 | 1 | artistic license 1 0 | artistic license(?: v| version)? 1 0
artistic | 3 | artistic license | (?:the )?artistic license
perl | 2 | same terms as perl itself | (?:under )?the same terms as perl itself
bsl-1.0 | 1 | boost software license | boost software license(?:(?: v| version)? 1 0)?
bsl-1.0 | 1 | bsl 1 0 | bsl 1 0
busl-1.1 | 1 | business source license | business source license(?:(?: v| version)? 1 1)?
busl-1.1 | 1 | busl 1 1 | busl 1 1
sspl-1.0 | 1 | server side public license | server side public license(?:(?: v| version)? 1)?
elastic-2.0 | 1 | elastic license | elastic license(?:(?: v| version)? 2(?: 0)?)?
commons-clause | 1 | commons clause | commons clause(?: license condition)?(?: v1 0)?
polyform-nc-1.0 | 1 | polyform noncommercial license | polyform noncommercial license(?: 1 0 0)?
polyform-small-1.0 | 1 | polyform small business license | polyform small business license(?: 1 0 0)?
unlicense | 1 | free unencumbered released public domain | this is free and unencumbered software released into the public domain
unlicense | 2 | unlicense | (?:the )?unlicense
wtfpl | 1 | do what you want public license | do what the [a-z]+ you want to public license
wtfpl | 2 | wtfpl | wtfpl
zlib | 2 | zlib license | zlib(?: libpng)? license
zlib | 1 | provided as is without express implied warranty liable | this software is provided as is without any express or implied warranty in no event will the authors be held liable
libpng | 2 | libpng license | libpng license
python-2.0 | 1 | python software foundation license | python software foundation license(?:(?: v| version)? 2)?
python-2.0 | 2 | psf license | psf license(?: agreement)?
php-3.01 | 1 | php license | php license(?:(?: v| version)? 3 01)?
ruby | 2 | ruby license | ruby license
openssl | 2 | openssl license | openssl license
openssl | 1 | includes developed openssl project | this product includes software developed by the openssl project
curl | 2 | curl license | curl license
ncsa | 1 | university illinois ncsa open source license | university of illinois ncsa open source license
postgresql | 2 | postgresql | postgresql licen[cs]e
vim | 2 | vim license | vim license
tcl | 2 | tcl license | tcl(?: tk)? license
w3c | 1 | w3c software notice license | w3c software(?: and document)? notice and license
w3c | 2 | w3c license | w3c license
ofl-1.1 | 1 | sil open font license | sil open font license(?:(?: v| version)? 1 1)?
ofl-1.1 | 2 | ofl 1 1 | ofl 1 1
ubuntu-font-1.0 | 1 | ubuntu font | ubuntu font licen[cs]e(?:(?: v| version)? 1 0)?
bitstream-vera | 2 | bitstream vera | bitstream vera(?: fonts?)? (?:copyright|license)
ms-pl | 1 | microsoft public license | microsoft public license(?: ms pl)?
ms-rl | 1 | microsoft reciprocal license | microsoft reciprocal license(?: ms rl)?
ms-pl | 2 | ms pl | ms pl
apsl-2.0 | 1 | apple public source license | apple public source license(?:(?: v| version)? 2(?: 0)?)?
intel | 2 | intel open source license | intel open source license
nasa-1.3 | 1 | nasa open source agreement | nasa open source agreement(?:(?: v| version)? 1 3)?
qpl-1.0 | 1 | q public license | q public license(?:(?: v| version)? 1 0)?
sleepycat | 2 | sleepycat license | sleepycat license
beerware | 1 | beer ware license | (?:the )?beer ware license
json | 1 | software shall be used good not evil | the software shall be used for good not evil
upl-1.0 | 1 | universal permissive license | universal permissive license(?:(?: v| version)? 1 0)?
cecill-2.1 | 1 | cecill 2 1 | cecill(?: v| version)? 2 1
cecill-b | 1 | cecill b | cecill b
cecill-c | 1 | cecill c | cecill c
cecill | 3 | cecill | cecill
mulanpsl-2.0 | 1 | mulan psl v2 | mulan psl v2
mulanpsl-2.0 | 1 | mulan permissive license | mulan permissive software license(?: v2| version 2)?
unicode | 1 | unicode license agreement | unicode(?: inc)? license agreement(?: data files and software)?
icu | 2 | icu license | icu license
odbl-1.0 | 1 | open database license | open (?:data commons )?(?:open )?database license(?:(?: v| version)? 1 0)?
odbl-1.0 | 2 | odbl | odbl
odc-by-1.0 | 1 | open data commons attribution license | open data commons attribution license(?:(?: v| version)? 1 0)?
pddl-1.0 | 1 | public domain dedication license | (?:open data commons )?public domain dedication and license
cdla-permissive-2.0 | 1 | community data license agreement permissive | community data license agreement permissive(?: (?:version )?2 0)?
cdla-sharing-1.0 | 1 | community data license agreement sharing | community data license agreement sharing(?: (?:version )?1 0)?
ogl-uk-3.0 | 1 | open government | open government licen[cs]e(?: v| version)? ?3(?: 0)?
ogl-uk | 2 | open government | open government licen[cs]e
etalab-2.0 | 1 | licence ouverte | licence ouverte(?:(?: v| version)? 2 0)?
dl-de-by-2.0 | 1 | datenlizenz deutschland | datenlizenz deutschland(?: namensnennung)?(?:(?: version)? 2 0)?
openrail-m | 1 | openrail | (?:creativeml |bigscience |bigcode )?openrail(?: m)?(?: license)?
openrail-m | 1 | open rail | (?:creativeml |bigscience |bigcode )?open rail(?: m)?(?: license)?
llama-community | 1 | llama community license | llama (?:[0-9] )?(?:[0-9] )?community license(?: agreement)?
gemma-terms | 2 | gemma terms of use | gemma terms of use
free-art-1.3 | 1 | free art license | free art license(?: 1 3)?
gutenberg | 1 | project gutenberg license | (?:the )?(?:full )?project gutenberg(?: tm)? license
gutenberg | 2 | ebook anyone anywhere | this ebook is for the use of anyone anywhere
spdx | 3 | spdx license identifier | spdx license identifier [^ ]+
mit | 1 | spdx license identifier mit | spdx license identifier mit
apache-2.0 | 1 | spdx license identifier apache | spdx license identifier apache 2 0
bsd-3-clause | 1 | spdx license identifier bsd 3 | spdx license identifier bsd 3 clause
bsd-2-clause | 1 | spdx license identifier bsd 2 | spdx license identifier bsd 2 clause
gpl-2.0 | 1 | spdx license identifier gpl 2 | spdx license identifier gpl 2 0(?: only| or later)?
gpl-3.0 | 1 | spdx license identifier gpl 3 | spdx license identifier gpl 3 0(?: only| or later)?
isc | 1 | spdx license identifier isc | spdx license identifier isc
mpl-2.0 | 1 | spdx license identifier mpl | spdx license identifier mpl 2 0
cc0-1.0 | 1 | spdx license identifier cc0 | spdx license identifier cc0 1 0
public-domain | 2 | public domain | (?:is |are |been )?(?:placed |released |dedicated )?(?:in|into|to) the public domain
public-domain | 4 | public domain | public domain
proprietary | 1 | proprietary confidential | (?:proprietary and confidential|confidential and proprietary)
proprietary | 2 | copying strictly prohibited | unauthori[sz]ed copying of this (?:file|document|software) .{0,60}?is strictly prohibited
proprietary | 2 | without prior written permission | (?:may not|must not|no part) .{0,160}? without (?:the )?(?:express )?prior written permission
proprietary | 2 | end user agreement | end user licen[cs]e agreement
non-commercial | 3 | non commercial use only | (?:for )?non commercial use only
non-commercial | 3 | personal use only | (?:for )?personal use only
research-only | 3 | research purposes only | (?:for )?(?:academic |non commercial )?research purposes only
no-derivatives | 3 | derivative works not permitted | (?:no )?derivative works (?:are )?not permitted
copyright | 4 | copyright | copyright (?:c )?(?:19|20)[0-9][0-9](?: (?:19|20)[0-9][0-9])?
copyright | 4 | copyrighted | (?:this|these) (?:work|works|material|materials) (?:is|are) copyrighted
reserved | 4 | some rights reserved | some rights reserved
reserved | 4 | droits réservés | tous droits réservés
reserved | 4 | rechte vorbehalten | alle rechte vorbehalten
reserved | 4 | derechos reservados | todos los derechos reservados
licensed | 4 | licensed under | (?:is |are )?licensed under(?: the)?(?: terms of)?(?: the)?
licensed | 4 | see license file | see (?:the )?license file
"""
