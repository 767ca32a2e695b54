"""Notices and full texts of common licences: a label, the words that a copy must
hold to be told from its neighbours, and the text."""

LICENCES = [
    ("agpl-3.0", "affero 3", "licensed under the gnu affero general public license version 3"),
    ("apache-2.0", "apache 2", "licensed under the apache license version 2.0"),
    ("cc-by-nc", "cc nc", "licensed under cc by nc 4.0"),
    ("cc-by-sa", "cc sa", "licensed under cc by sa 4.0"),
    ("gpl-3.0", "gnu 3", "licensed under the gnu general public license version 3"),
    ("lgpl", "lesser", "licensed under the gnu lesser general public license"),
    ("mit", "mit", "released under the mit license"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mit-text", "granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2.0", "apache", """
        licensed under the apache license version 2.0 the license you may not use this file except in compliance with the license
        you may obtain a copy of the license at http www apache org licenses license 2.0
        unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
        without warranties or conditions of any kind either express or implied
        see the license for the specific language governing permissions and limitations under the license"""),
    ("gpl", "gnu", """
        this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
        as published by the free software foundation either version 3 of the license or at your option any later version
        this program is distributed in the hope that it will be useful but without any warranty
        without even the implied warranty of merchantability or fitness for a particular purpose
        see the gnu general public license for more details"""),
    ("isc", "granted", """
        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
        provided that the above copyright notice and this permission notice appear in all copies"""),
    ("mit-text", "sublicense", """
        permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software
        to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense
        and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions
        the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
        the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
        fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable for any claim damages
        or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software
        or the use or other dealings in the software"""),
]
