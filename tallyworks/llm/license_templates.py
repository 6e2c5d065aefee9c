"""Default templates for license detection, as (label, text) pairs."""

# The names of four license families.
FAMILY_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

# License versions and variants, and other short rights statements.
SHORT_STATEMENTS = (
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("mpl", "Mozilla Public License"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc0", "CC0 1.0"),
    ("all-rights-reserved", "All rights reserved"),
)

# Opening text of the standard notices that these licenses ask authors to include.
NOTICES = (
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software""",
    ),
    (
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    (
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software""",
    ),
)

DEFAULT_TEMPLATES = FAMILY_NAMES + SHORT_STATEMENTS + NOTICES
