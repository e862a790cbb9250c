"""Signatures of licenses: identifiers, names and characteristic sentences, by label.

Signatures are written as words in lower case, as a text's punctuation does not count, and
separated by bars. ``#2.0`` stands for the ways to write a version: ``2.0``, ``v2.0``,
``version 2.0``, and the same without ``.0``.
"""

# Names and identifiers that mean the license wherever they stand.
NAMES = {
    "gpl": "gnu general public license|gnu gpl|gpl|gpl license",
    "gpl-1.0": "gpl #1.0|gplv1|gnu general public license #1.0|gnu gpl #1.0",
    "gpl-2.0": "gpl #2.0|gplv2|gpl2|gpl 2 0 only|gnu general public license #2.0|gnu gpl #2.0|gnu gplv2",
    "gpl-2.0-or-later": "gpl 2 0 or later|gplv2 or later|gnu general public license #2.0 or later|gnu gpl #2.0 or later",
    "gpl-3.0": "gpl #3.0|gplv3|gpl3|gpl 3 0 only|gnu general public license #3.0|gnu gpl #3.0|gnu gplv3",
    "gpl-3.0-or-later": "gpl 3 0 or later|gplv3 or later|gnu general public license #3.0 or later|gnu gpl #3.0 or later",
    "lgpl": "gnu lesser general public license|gnu library general public license|gnu lgpl|lgpl|lesser general public license",
    "lgpl-2.0": "lgpl #2.0|lgplv2|lgpl 2 0 only|lgpl 2 0 or later|gnu library general public license #2.0",
    "lgpl-2.1": "lgpl #2.1|lgpl 2 1 only|lgpl 2 1 or later|gnu lesser general public license #2.1|gnu lgpl #2.1",
    "lgpl-3.0": "lgpl #3.0|lgplv3|lgpl 3 0 only|lgpl 3 0 or later|gnu lesser general public license #3.0|gnu lgpl #3.0",
    "agpl": "gnu affero general public license|gnu agpl|agpl|affero general public license",
    "agpl-3.0": "agpl #3.0|agplv3|agpl 3 0 only|agpl 3 0 or later|gnu affero general public license #3.0|gnu agpl #3.0",
    "gfdl": "gnu free documentation license|gfdl|gnu fdl",
    "gfdl-1.2": "gfdl #1.2|gnu free documentation license #1.2",
    "gfdl-1.3": "gfdl #1.3|gnu free documentation license #1.3",
    "apache": "apache license|apache software license|apache licensed",
    "apache-1.1": "apache license #1.1|apache software license #1.1",
    "apache-2.0": "apache 2 0|apache2 license|apache 2 license|apache license #2.0|apache software license #2.0|asl 2 0",
    "mit": "mit license|mit licensed|expat license|the mit license mit|mit x11 license|x11 license",
    "mit-0": "mit no attribution",
    "bsd": "bsd license|bsd licensed|bsd style license|berkeley software distribution license",
    "0bsd": "0bsd|zero clause bsd|bsd zero clause license",
    "bsd-2-clause": "bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd license|freebsd license|bsd 2 clause license|2 clause bsd license",
    "bsd-3-clause": "bsd 3 clause|3 clause bsd|three clause bsd|new bsd license|modified bsd license|revised bsd license|bsd 3 clause license|3 clause bsd license",
    "bsd-4-clause": "bsd 4 clause|4 clause bsd|four clause bsd|original bsd license|bsd 4 clause license",
    "mpl": "mozilla public license",
    "mpl-1.1": "mpl #1.1|mozilla public license #1.1",
    "mpl-2.0": "mpl #2.0|mozilla public license #2.0",
    "epl": "eclipse public license",
    "epl-1.0": "epl v1 0|eclipse public license #1.0",
    "epl-2.0": "epl v2 0|eclipse public license #2.0",
    "edl-1.0": "eclipse distribution license|eclipse distribution license #1.0",
    "eupl": "european union public license|eupl",
    "eupl-1.1": "eupl #1.1|european union public license #1.1",
    "eupl-1.2": "eupl #1.2|european union public license #1.2",
    "cddl": "common development and distribution license|cddl",
    "cddl-1.0": "cddl #1.0|common development and distribution license #1.0",
    "cddl-1.1": "cddl #1.1|common development and distribution license #1.1",
    "cpl-1.0": "common public license|common public license #1.0",
    "cpal-1.0": "cpal 1 0|common public attribution license|common public attribution license #1.0",
    "isc": "isc license|isc licensed",
    "zlib": "zlib license|zlib libpng license",
    "libpng": "libpng license|png reference library license",
    "bsl-1.0": "boost license|boost software license|boost software license #1.0",
    "busl-1.1": "busl 1 1|business source license|business source license #1.1",
    "sspl-1.0": "sspl 1 0|server side public license|server side public license #1.0",
    "elastic-2.0": "elastic license|elastic license #2.0",
    "artistic": "artistic license|perl license",
    "artistic-1.0": "artistic license #1.0",
    "artistic-2.0": "artistic license #2.0",
    "python": "python software foundation license|psf license|python license",
    "psf-2.0": "python software foundation license #2.0|psf license agreement",
    "php": "php license",
    "php-3.01": "php license #3.01",
    "ruby": "ruby license",
    "unlicense": "unlicense",
    "wtfpl": "wtfpl|do what the fuck you want to public license",
    "ofl": "sil open font license|open font license",
    "ofl-1.1": "sil open font license #1.1|open font license #1.1",
    "odbl": "open database license|odbl",
    "odbl-1.0": "odbl #1.0|open database license #1.0",
    "odc-by": "open data commons attribution license|odc by",
    "pddl-1.0": "pddl 1 0|public domain dedication and license|open data commons public domain dedication",
    "osl": "open software license",
    "osl-3.0": "open software license #3.0",
    "afl": "academic free license",
    "afl-3.0": "academic free license #3.0",
    "ecl-2.0": "educational community license|educational community license #2.0",
    "ms-pl": "ms pl|microsoft public license",
    "ms-rl": "ms rl|microsoft reciprocal license",
    "apsl": "apple public source license",
    "apsl-2.0": "apsl 2 0|apple public source license #2.0",
    "ipl-1.0": "ibm public license|ibm public license #1.0",
    "postgresql": "postgresql license|postgres license",
    "openssl": "openssl license|ssleay license",
    "curl": "curl license",
    "ncsa": "ncsa open source license|university of illinois open source license",
    "upl-1.0": "universal permissive license|universal permissive license #1.0",
    "zpl-2.1": "zope public license|zope public license #2.1",
    "lppl-1.3c": "lppl 1 3c|latex project public license|latex project public license #1.3c",
    "qpl-1.0": "q public license|q public license #1.0",
    "cecill": "cecill|cecill license|cecill free software license",
    "cecill-2.1": "cecill #2.1",
    "cecill-b": "cecill b",
    "cecill-c": "cecill c",
    "mulan": "mulan permissive software license",
    "mulanpsl-2.0": "mulanpsl 2 0|mulan psl v2|mulan permissive software license #2.0",
    "blueoak-1.0.0": "blueoak 1 0 0|blue oak model license",
    "cc-by": "cc by|creative commons attribution|creative commons attribution license",
    "cc-by-sa": "cc by sa|creative commons attribution sharealike|creative commons attribution share alike",
    "cc-by-nc": "cc by nc|creative commons attribution noncommercial|creative commons attribution non commercial",
    "cc-by-nd": "cc by nd|creative commons attribution noderivatives|creative commons attribution noderivs|creative commons attribution no derivatives",
    "cc-by-nc-sa": "cc by nc sa|creative commons attribution noncommercial sharealike|creative commons attribution non commercial share alike",
    "cc-by-nc-nd": "cc by nc nd|creative commons attribution noncommercial noderivatives|creative commons attribution noncommercial noderivs|creative commons attribution non commercial no derivatives",
    "cc0-1.0": "cc0|cc0 #1.0|creative commons zero|creative commons zero #1.0|cc0 1 0 universal",
}
for _kind, _name in {
    "cc-by": "attribution", "cc-by-sa": "attribution sharealike", "cc-by-nc": "attribution noncommercial", "cc-by-nd": "attribution noderivatives",
    "cc-by-nc-sa": "attribution noncommercial sharealike", "cc-by-nc-nd": "attribution noncommercial noderivatives",
}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"{_kind}-{_version}"] = f"{_kind.replace('-', ' ')} #{_version}|creative commons {_name} #{_version}|creative commons {_name} {_version.replace('.', ' ')} international"

# Identifiers that are also ordinary words, names or scores of a league: they count only where a license is named.
TAGS = {
    "mit": "mit|expat|x11", "isc": "isc", "zlib": "zlib", "libpng": "libpng", "apache": "apache", "bsd": "bsd", "php": "php", "ruby": "ruby",
    "artistic": "artistic", "python": "python", "psf-2.0": "python 2 0|psf 2 0", "postgresql": "postgresql", "openssl": "openssl", "curl": "curl", "ncsa": "ncsa", "mpl": "mpl", "epl": "epl",
    "mit-0": "mit 0", "epl-1.0": "epl 1 0", "epl-2.0": "epl 2 0", "afl-3.0": "afl 3 0", "osl-3.0": "osl 3 0", "ecl-2.0": "ecl 2 0", "bsl-1.0": "bsl 1 0", "cpl-1.0": "cpl 1 0", "ipl-1.0": "ipl 1 0",
    "upl-1.0": "upl 1 0", "qpl-1.0": "qpl 1 0", "zpl-2.1": "zpl 2 1", "ofl-1.1": "ofl 1 1", "artistic-1.0": "artistic 1 0", "artistic-2.0": "artistic 2 0", "php-3.01": "php 3 01", "apache-1.1": "apache 1 1",
}

# Sentences of the license texts and of the notices that they ask for.
SENTENCES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy"
    "|to use copy modify merge publish distribute sublicense and or sell copies of the software"
    "|the above copyright notice and this permission notice shall be included in all copies",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee"
    "|permission to use copy modify and distribute this software for any purpose with or without fee",
    "bsd": "redistributions of source code must retain the above copyright notice"
    "|redistributions in binary form must reproduce the above copyright notice"
    "|redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-3-clause": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-4-clause": "all advertising materials mentioning features or use of this software must display",
    "apache-2.0": "you may not use this file except in compliance with the license"
    "|terms and conditions for use reproduction and distribution"
    "|www apache org licenses license 2 0",
    "gpl": "gnu general public license as published by the free software foundation"
    "|everyone is permitted to copy and distribute verbatim copies of this license document",
    "gpl-2.0-or-later": "gnu general public license as published by the free software foundation either version 2 of the license or",
    "gpl-3.0-or-later": "gnu general public license as published by the free software foundation either version 3 of the license or",
    "lgpl": "gnu lesser general public license as published by the free software foundation",
    "lgpl-2.1": "gnu lesser general public license as published by the free software foundation either version 2 1 of the license or",
    "lgpl-3.0": "gnu lesser general public license as published by the free software foundation either version 3 of the license or",
    "agpl-3.0": "gnu affero general public license as published by the free software foundation",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0|mozilla org mpl 2 0",
    "mpl-1.1": "the contents of this file are subject to the mozilla public license version 1 1",
    "epl-1.0": "this program and the accompanying materials are made available under the terms of the eclipse public license v1 0",
    "epl-2.0": "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0",
    "zlib": "the origin of this software must not be misrepresented"
    "|altered source versions must be plainly marked as such",
    "bsl-1.0": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "wtfpl": "you just do what the fuck you want to",
    "postgresql": "permission to use copy modify and distribute this software and its documentation for any purpose without fee",
    "openssl": "this product includes software developed by the openssl project",
    "ofl-1.1": "this font software is licensed under the sil open font license version 1 1",
    "cc0-1.0": "creativecommons org publicdomain zero 1 0",
    "cc-by-4.0": "creativecommons org licenses by 4 0",
    "cc-by-sa-3.0": "creativecommons org licenses by sa 3 0",
    "cc-by-sa-4.0": "creativecommons org licenses by sa 4 0",
    "cc-by-nc-4.0": "creativecommons org licenses by nc 4 0",
    "cc-by-nd-4.0": "creativecommons org licenses by nd 4 0",
    "cc-by-nc-sa-4.0": "creativecommons org licenses by nc sa 4 0",
    "cc-by-nc-nd-4.0": "creativecommons org licenses by nc nd 4 0",
}
