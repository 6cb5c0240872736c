"""Wording by which licenses are known: their own text, the notices they ask files to carry, and titles.

Every signature is a license, a word that it cannot do without, and words in lower case without
punctuation.  ``@`` stands for "version", "v" or nothing before a number."""

from __future__ import annotations

_MIT = "permission is hereby granted free of charge to any person obtaining a copy"
_MIT_FILES = rf"{_MIT} of this software and associated documentation files the \S*software\S* to deal"
_ISC = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
_BSD = "redistribution and use in source and binary forms with or without modification are permitted"
_BSD_CLAUSES = (
    f"{_BSD} provided that the following conditions are met (?:1 )?redistributions of source code must retain the above "
    "copyright notice this list of conditions and the following disclaimer (?:2 )?redistributions in binary form must "
    "reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or "
    "other materials provided with the distribution"
)
_BY_FSF = "as published by the free software foundation(?: either)?@"
_VERBATIM = "everyone is permitted to copy and distribute verbatim"

#: Sentences of the licenses themselves.
BODIES = [
    ("mit", "hereby", _MIT),
    ("mit-0", "hereby", rf"{_MIT_FILES} in the software without restriction including without limitation the rights to use copy "
     "modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software "
     "is furnished to do so the software is provided"),
    ("ncsa", "hereby", f"{_MIT_FILES} with the software without restriction"),
    ("ofl-1.1", "hereby", f"{_MIT} of the font software"),
    ("unicode", "hereby", f"{_MIT} of (?:the unicode )?data files"),
    ("bsl-1.0", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
     "software and accompanying documentation covered by this license"),
    ("upl-1.0", "hereby", "subject to the condition set forth below permission is hereby granted to any person obtaining a copy"),
    ("isc", "hereby", f"{_ISC} provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", "hereby", f"{_ISC} the software is provided"),
    ("postgresql", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose "
     "without fee and without a written agreement is hereby granted"),
    ("hpnd", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose "
     "and without fee is hereby granted"),
    ("hpnd-sell", "hereby", "permission to use copy modify distribute and sell this software and its documentation for any "
     "purpose is hereby granted without fee"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("bsd", "redistribution", _BSD),
    ("bsd-2-clause", "redistribution", f"{_BSD_CLAUSES} this software is provided"),
    ("bsd-3-clause", "redistribution", f"{_BSD_CLAUSES} (?:3 )?(?:neither the names? of|the names? of)"),
    ("bsd-4-clause", "redistribution", f"{_BSD_CLAUSES} (?:3 )?all advertising materials mentioning features"),
    ("apache-2.0", "contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty "
     "free irrevocable copyright license to reproduce prepare derivative works of"),
    ("apache-1.1", "apache", "this product includes software developed by the apache software foundation"),
    ("gpl-2.0", "general", "the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("gpl-2.0", "general", "saying it may be distributed under the terms of this general public license"),
    ("gpl-3.0", "general", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl-3.0", "general", "this license refers to version 3 of the gnu general public license"),
    ("lgpl-2.1", "lesser", "this license the lesser general public license applies to some specially designated software packages"),
    ("lgpl-3.0", "lesser", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("agpl-3.0", "affero", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "affero", "this license refers to version 3 of the gnu affero general public license"),
    ("wtfpl", "verbatim", f"{_VERBATIM} or modified copies of this license document and changing it is allowed"),
    ("gnu", "verbatim", f"{_VERBATIM} copies of this license document but changing it is not allowed"),
    ("artistic-2.0", "verbatim", f"{_VERBATIM} copies of this license document but changing it is not allowed preamble this "
     "license establishes the terms under which a given free software package may be copied"),
    ("artistic-1.0", "artistic", "the copyright holder maintains some semblance of artistic control"),
    ("zlib", "anyone", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("beerware", "beer", "if we meet some day and you think this stuff is worth it you can buy me a beer"),
    ("epl-1.0", "eclipse", "the accompanying program is provided under the terms of this eclipse public license agreement"),
    ("epl-2.0", "eclipse", "the accompanying program is provided under the terms of this eclipse public license epl"),
    ("psf-2.0", "python", "this license agreement is between the python software foundation"),
    ("openssl", "openssl", "this product includes software developed by the openssl project"),
    ("ssleay", "cryptographic", "this product includes cryptographic software written by eric young"),
    ("php", "php", "this product includes php software freely available from"),
    ("cecill", "cecill", "this software is governed by the cecill license under french law"),
]

#: Notices that files carry.
HEADERS = [
    ("gpl-1.0", "general", f"gnu general public license {_BY_FSF}1"),
    ("gpl-2.0", "general", f"gnu general public license {_BY_FSF}2"),
    ("gpl-2.0", "general", "gnu general public license@2(?: 0)?(?: only)? as published by the free software foundation"),
    ("gpl-3.0", "general", f"gnu general public license {_BY_FSF}3"),
    ("gpl-3.0", "general", "gnu general public license@3(?: 0)?(?: only)? as published by the free software foundation"),
    ("lgpl-2.0", "library", f"gnu library general public license {_BY_FSF}2"),
    ("lgpl-2.0", "lesser", f"gnu lesser general public license {_BY_FSF}2"),
    ("lgpl-2.1", "lesser", f"gnu lesser general public license {_BY_FSF}2 1"),
    ("lgpl-3.0", "lesser", f"gnu lesser general public license {_BY_FSF}3"),
    ("agpl-3.0", "affero", f"gnu affero general public license {_BY_FSF}3"),
    ("gfdl-1.1", "documentation", "gnu free documentation license@1 1 or any later version"),
    ("gfdl-1.2", "documentation", "gnu free documentation license@1 2 or any later version"),
    ("gfdl-1.3", "documentation", "gnu free documentation license@1 3 or any later version"),
    ("apache-2.0", "apache", "licensed under the apache license@2 0 the license you may not use this file except in compliance"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mpl-1.0", "mozilla", "subject to the mozilla public license@1 0 the license"),
    ("mpl-1.1", "mozilla", "subject to the mozilla public license@1 1 the license"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license@2 0"),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("epl-1.0", "eclipse", "made available under the terms of the eclipse public license@1 0 which accompanies this distribution"),
    ("epl-2.0", "eclipse", "made available under the terms of the eclipse public license@2 0 which"),
    ("cddl-1.0", "distribution", "subject to the terms of the common development and distribution license"),
    ("bsd", "bsd", "governed by a bsd style license that can be found in the license file"),
    ("mit", "mit", "governed by an mit style license that can be found in the license file"),
    ("perl-5", "perl", "redistribute it and or modify it under the same terms as perl"),
    ("eupl-1.1", "eupl", "licensed under the eupl@1 1"),
    ("eupl-1.2", "eupl", "licensed under the eupl@1 2"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("isc", "opensource", "opensource org licenses? isc(?: license)?"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl 3 0"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("cc-by-2.0", "creativecommons", "creativecommons org licenses by 2 0"),
    ("cc-by-3.0", "creativecommons", "creativecommons org licenses by 3 0"),
    ("cc-by-4.0", "creativecommons", "creativecommons org licenses by 4 0"),
    ("cc-by-sa-2.0", "creativecommons", "creativecommons org licenses by sa 2 0"),
    ("cc-by-sa-3.0", "creativecommons", "creativecommons org licenses by sa 3 0"),
    ("cc-by-sa-4.0", "creativecommons", "creativecommons org licenses by sa 4 0"),
    ("cc-by-nd-3.0", "creativecommons", "creativecommons org licenses by nd 3 0"),
    ("cc-by-nd-4.0", "creativecommons", "creativecommons org licenses by nd 4 0"),
    ("cc-by-nc-3.0", "creativecommons", "creativecommons org licenses by nc 3 0"),
    ("cc-by-nc-4.0", "creativecommons", "creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-sa-3.0", "creativecommons", "creativecommons org licenses by nc sa 3 0"),
    ("cc-by-nc-sa-4.0", "creativecommons", "creativecommons org licenses by nc sa 4 0"),
    ("cc-by-nc-nd-3.0", "creativecommons", "creativecommons org licenses by nc nd 3 0"),
    ("cc-by-nc-nd-4.0", "creativecommons", "creativecommons org licenses by nc nd 4 0"),
]

#: Titles, which may stand alone as a heading.
TITLES = [
    ("apache-1.0", "apache", "apache(?: software)? license@1 0"),
    ("apache-1.1", "apache", "apache(?: software)? license@1 1"),
    ("apache-2.0", "apache", "apache(?: software)? license@2(?: 0)?"),
    ("gpl-1.0", "general", "gnu general public license@1(?: 0)?"),
    ("gpl-2.0", "general", "gnu general public license@2(?: 0)?"),
    ("gpl-3.0", "general", "gnu general public license@3(?: 0)?"),
    ("lgpl-2.0", "library", "gnu library general public license@2(?: 0)?"),
    ("lgpl-2.1", "lesser", "gnu lesser general public license@2 1"),
    ("lgpl-3.0", "lesser", "gnu lesser general public license@3(?: 0)?"),
    ("agpl-3.0", "affero", "gnu affero general public license@3(?: 0)?"),
    ("gfdl-1.1", "documentation", "gnu free documentation license@1 1"),
    ("gfdl-1.2", "documentation", "gnu free documentation license@1 2"),
    ("gfdl-1.3", "documentation", "gnu free documentation license@1 3"),
    ("mpl-1.0", "mozilla", "mozilla public license@1 0"),
    ("mpl-1.1", "mozilla", "mozilla public license@1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license@2(?: 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license@1 0"),
    ("epl-2.0", "eclipse", "eclipse public license@2(?: 0)?"),
    ("bsd-2-clause", "bsd", "bsd 2 clause license"),
    ("bsd-3-clause", "bsd", "bsd 3 clause license"),
    ("bsl-1.0", "boost", "boost software license@1 0"),
    ("bsl-1.1", "business", "business source license@1 1"),
    ("afl-3.0", "academic", "academic free license@3 0"),
    ("artistic-1.0", "artistic", "artistic license@1 0"),
    ("artistic-2.0", "artistic", "artistic license@2 0"),
    ("cddl-1.0", "distribution", "common development and distribution license(?: cddl)?(?:@1 0)?"),
    ("ofl-1.1", "font", "sil open font license(?:@1 1)?"),
    ("odbl-1.0", "database", "open database license(?: odbl)?(?:@1 0)?"),
    ("eupl-1.1", "european", "european union public licen[cs]e@1 1"),
    ("eupl-1.2", "european", "european union public licen[cs]e@1 2"),
    ("ms-pl", "microsoft", "microsoft public license(?: ms pl)?"),
    ("ms-rl", "microsoft", "microsoft reciprocal license(?: ms rl)?"),
    ("psf-2.0", "python", "python software foundation license(?:@2)?"),
    ("wtfpl", "fuck", "do what the fuck you want to public license"),
    ("osl-3.0", "open", "open software license@3 0"),
    ("ogl-3.0", "government", "open government licence@3 0"),
    ("sspl-1.0", "server", "server side public license(?:@1)?"),
    ("elastic-2.0", "elastic", "elastic license@2 0"),
    ("upl-1.0", "permissive", "universal permissive license(?: upl)?(?:@1 0)?"),
    ("mulanpsl-2.0", "mulan", "mulan permissive software license@2"),
    ("ipl-1.0", "ibm", "ibm public license(?:@1 0)?"),
    ("cpl-1.0", "common", "common public license(?:@1 0)?"),
    ("lppl-1.3", "latex", "latex project public license(?:@1 3c?)?"),
    ("zpl-2.1", "zope", "zope public license(?: zpl)?@2 1"),
    ("cc0-1.0", "cc0", "cc0 1 0 universal"),
    ("cc-by-3.0", "attribution", "attribution 3 0 unported"),
    ("cc-by-4.0", "attribution", "attribution 4 0 international"),
    ("cc-by-sa-3.0", "attribution", "attribution sharealike 3 0 unported"),
    ("cc-by-sa-4.0", "attribution", "attribution sharealike 4 0 international"),
    ("cc-by-nd-4.0", "attribution", "attribution noderivatives 4 0 international"),
    ("cc-by-nc-4.0", "attribution", "attribution noncommercial 4 0 international"),
    ("cc-by-nc-sa-4.0", "attribution", "attribution noncommercial sharealike 4 0 international"),
    ("cc-by-nc-nd-4.0", "attribution", "attribution noncommercial noderivatives 4 0 international"),
]
