"""Generate small edge-case input tables with nulls, blanks, invalid values, ties and duplicates.

All data, including the corrupt files, is synthetic. Values are sampled from short lists so that
keys collide in every join and aggregation.
"""

import datetime
import random

from tests.support import to_sheet_rows, create_workbook, write_tables

BLANKS = [None, "", " \xa0"]
GROUP_CODES = [
    "101",
    "151",
    "154",
    "193",
    "201",
    "262",
    "304",
    "305",
    "851",
    "051",
    "10",
    "5",
]
CNAE_CODES = GROUP_CODES + """
    15 20 26 30 85 05 1 10.1 1011 10.11-2 10.12-0 30.41-5 1011-2/01 1011202 3041-5/00 8511-2/00
    0511-0/00 511000 1011201999 C B c n/d １０１
""".split()
ISIC_CODES = "10 15 20 26 30 101 303 304 1010 1020 3030 1 10*".split()
CLASSES = ["Alta", "Média Alta", "Média", "Média Baixa"]
PRODUCT_CODES = [
    "01012100",
    "02011000",
    "02012000",
    "88024010",
    "88024090",
    "1012100",
    "8802",
    "NA",
]
TEXTS = [
    "ABATE DE RESES",
    "Abate de aves",
    "abate, de AVES!",
    "ÓLEOS. GORDURAS",
    "(ÁB) C. DE",
    "3D X",
    "Ab. cd?  Ef!\tGh",
    "Fabricação de aves",
    "🔧 Graßel & Łódź",
    "工坊",
    "--",
    "Reses",
]
AMOUNTS = [None, -5, 0, 0, 1, 7, 30, 4_000]

# (edition, predecessor, release year). Edition 7 appears only in sheets; edition 9 has no sheets.
REVISIONS = [
    (1, None, 2010),
    (2, 1, 2012),
    (3, 2, 2014),
    (4, 3, 2016),
    (5, 4, 2016),
    (6, 99, None),
    (9, 1, None),
]
EDITIONS_IN_USE = [1, 1, 1, 2, 2, 3, 4, 7, 9, None]

ACCOUNTS_HEADER = [
    "Ativ. divulg.",
    "Descr. ativ.\ndivulgação",
    "Seção ISIC Rev. 4 (1)",
    "(Resumo CNAE 2.0) ativ./divisão 2dig",
]
HEADERS = {
    "long": ["CNAE", "Descr_Cnae"],
    "wide": [
        "cnae_secao",
        "cnae_divisao",
        "cnae_grupo",
        "cnae_grupo_descr",
        "cnae_classe",
        "cnae_subclasse",
        "cnae_subclasse_descr",
    ],
    "classes": ["isic", "ocde_class"],
    "missions": ["cnae", "missao", "hs"],
}
PRODUCT_FILES = [
    (
        'CO_NCM;x;"No_Ncm_Por";co_isic_classe;VL_UNITARIO\r\n\r\n'
        '01;1;"a;\r\n""b""";NA;1.234,5\r\n02\r\n'
    ),
    '\nco_isic_classe; co_ncm\xa0;no_ncm_por\n0142;"NA";Maçã;surplus\n;;\n \n"";2;5" x 3"',
    "vl_unitario;co_ncm;no_ncm_por;co_isic_classe\n12.5\n-0,01\n1,234\n9.999.999.999.999.999,99\n",
    "co_ncm;no_ncm_por;co_isic_classe\n",
    'co_ncm;no_ncm_por;co_isic_classe\n1;"cut off',
    "co_ncm;CO_NCM;no_ncm_por;co_isic_classe\n1;2;3;4\n",
    ";;\n1;2;3\n",
    "\r\n\n",
]

# Valid rows appended to odd-numbered editions so that long join chains still produce matches.
VALID_EDGES = "1010:10112 1010:30415 3030:30415 3030:85112 3030:10112 101:101 19:19"
VALID_ROWS = {
    "long": [
        [code, "ABATE DE AVES"] for code in ("0511-0/00", "05", "10.11-2", "10.11-7")
    ],
    "wide": [["C", "19", "193", "Grupo"]],
    "bridge": [
        [isic, "a", cnae]
        for isic, cnae in (edge.split(":") for edge in VALID_EDGES.split())
    ],
    "products": [
        ["03021100", "1", "Trutas", "1010"],
        ["03021300", "1", "Salmões", "3030"],
    ],
    "classes": [["19", "Média"]],
}


class EdgeCaseRowGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def cell(self, values):
        if self.random.random() < 0.1:
            return self.pick(BLANKS)
        prefix = self.pick(["", "", "", "\t", "\xa0"])
        suffix = self.pick(["", "", " \n"])
        return prefix + self.pick(values) + suffix

    def instant(self, day_offsets):
        offset = datetime.timedelta(
            self.pick(day_offsets), microseconds=self.pick([0, 0, -1, 60_000_000])
        )
        return datetime.datetime(2021, 1, 1) + offset

    def code_list(self):
        tokens = self.random.choices(
            ["85*", "10", "101", "1011", "304", "30*", "", "1"], k=3
        )
        return self.cell(
            [self.pick(["+", " + ", "\xa0+"]).join(tokens[: self.pick([1, 2, 3])])]
        )

    def wide_row(self):
        group = self.pick(GROUP_CODES)
        return [
            self.cell("CCCCBc"),
            self.cell([group[:2]] * 6 + ["16", "5"]),
            self.cell([group]),
            self.cell(["Grupo", "Grupo", "GRUPO"]),
            self.cell([group + "12"]),
            self.cell([group + "1201", group + "1202", "3041500"]),
            self.cell(TEXTS),
        ]

    def draw(self, n_rows, *column_values):
        return [[self.cell(values) for values in column_values] for _ in range(n_rows)]

    def accounts(self):
        """Generate an accounts sheet with shuffled columns and title rows that look like data."""
        names = ["Ensino pública", "Ensino privada", "Ensino Privada", "Abate"]
        rows = [[*row, self.code_list()] for row in self.draw(12, "12345", names, "CP")]
        header = [*ACCOUNTS_HEADER[:3], self.pick([ACCOUNTS_HEADER[3]] * 5 + [None])]
        blank_row, footer = [None, " "] * 2, ["Fonte"] * 4
        column_order = self.random.sample(range(4), 4)
        sheet = [*rows[:2], blank_row, header, *rows[2:], blank_row, footer]
        return [[row[index] for index in column_order] for row in sheet]

    def bridge(self):
        """Generate a bridge sheet whose preamble and header rows look like edges."""
        column_values = [*ISIC_CODES, "C"], TEXTS, CNAE_CODES, "*", TEXTS, "pq"
        rows = self.draw(self.pick([66, 75, 110]), *column_values)
        blank_row = [None, "\xa0"] * 3
        header = ["10", "b", "10", "d", "e", "e"]
        return [*rows[:53], blank_row, header, *rows[53:]]

    def sheets(self):
        industries = ["1010", "1020", "3030", "3040", "1", "NA"]
        prefixes = ["02", "0201", "88024010", "0"]
        return {
            "long": self.draw(35, CNAE_CODES, TEXTS),
            "wide": [self.wide_row() for _ in range(20)],
            "accounts": self.accounts(),
            "bridge": self.bridge(),
            "products": self.draw(11, PRODUCT_CODES, "1", TEXTS, industries),
            "classes": self.draw(9, ISIC_CODES, CLASSES),
            "missions": self.draw(9, CNAE_CODES, ["Missão 1", "Missão 2"], prefixes),
        }

    def files(self):
        """Yield one delivery's files, some with reordered, missing or duplicate columns."""
        for kind, sheet in self.sheets().items():
            if kind in HEADERS:
                sheet = [HEADERS[kind], *sheet[:3], [None] * 7, *sheet[3:]]
            if kind != "products":
                yield kind, create_workbook(
                    [None, row[0], None, *row[1:]] for row in sheet
                )
                malformed_payloads = [
                    create_workbook(row[::-1] for row in sheet),
                    create_workbook([*row, row[0]] for row in sheet),
                    create_workbook(row[1:] for row in sheet),
                    create_workbook(sheet[:1]),
                    create_workbook(sheet)[:-30],
                    create_workbook([]),
                    None,
                ]
                yield kind, self.pick(malformed_payloads)
        yield "unheard_of", create_workbook([["a"], ["b"]])

    def filing(self, filing_id):
        return {
            "filing_id": filing_id,
            "establishment_id": self.pick(range(40)),
            "edition_id": self.pick(EDITIONS_IN_USE),
            "ref_year": self.pick(range(2019, 2024)),
            "filed_at": self.instant([0, 1, 200, 900]),
            "cnae": self.cell(CNAE_CODES),
            "cnae_secundaria": self.code_list(),
            "activity_text": self.cell(TEXTS),
            "ownership": self.pick(["pública", "privada", "Privada", None]),
            "state_code": self.pick(["E1", "E2", "", None]),
            "employees": self.pick(AMOUNTS),
            "payroll_cents": self.pick(AMOUNTS),
        }

    def trade_line(self, line_id):
        return {
            "line_id": line_id,
            "establishment_id": self.pick([*range(44), None, None] + [1] * 20),
            "edition_id": self.pick(EDITIONS_IN_USE),
            "trade_date": self.instant(
                [-400, 0, 1, 2, 200, 340, 370, 901, 3000]
            ).date(),
            "received_at": self.instant(range(99)),
            "flow": self.pick(["export"] * 6 + ["import"] * 3 + ["Export", None]),
            "co_ncm": self.cell(PRODUCT_CODES + ["0302.11.00", "03021300"] * 2),
            "country_code": self.pick(["P1", "P2", "", None]),
            "value_cents": self.pick(AMOUNTS),
            "net_kg": [None, -1, 0, 1, 7, 40, 10**9][line_id % 7],
        }

    def edit(self, edit_id):
        return {
            "edit_id": edit_id,
            "edition_id": self.pick([1, 1, 2, 3, 9]),
            "edited_at": self.instant([0, 1, 50]),
            "received_at": self.instant(range(99)),
            "edit_kind": self.pick(["put"] * 5 + ["delete"] * 3 + ["PUT", None]),
            "cnae": self.cell(CNAE_CODES[:8]),
            "isic": self.cell([*ISIC_CODES[4:8], "C"]),
            "isic_obs": self.cell("pq"),
        }

    def with_copies(self, make_row, n_rows):
        records = [make_row(row_id) for row_id in range(n_rows)]
        return records + self.random.choices(records, k=n_rows // 8)


def write(output_dir, seed):
    """Write all input tables to ``output_dir`` and return its path."""
    generator = EdgeCaseRowGenerator(seed)
    tables = {
        "editions": [
            (edition, "Instituto", predecessor, year and datetime.date(year, 1, 1))
            for edition, predecessor, year in REVISIONS
        ]
    }
    for edition in range(1, 9):
        for kind, sheet in generator.sheets().items():
            sheet_rows = to_sheet_rows(
                edition, sheet + VALID_ROWS.get(kind, []) * (edition % 2)
            )
            # Truncate the last edition's sheets before their header row.
            tables.setdefault(f"raw_{kind}", []).extend(
                sheet_rows[: 2 if edition == 8 else None]
            )
    tables["filings"] = generator.with_copies(generator.filing, 400)
    tables["trade_lines"] = generator.with_copies(generator.trade_line, 1_500)
    tables["bridge_edits"] = generator.with_copies(generator.edit, 300)

    files = [
        (edition, *file)
        for edition in (1, 2, 21, 22, 23, 24)
        for file in generator.files()
    ]
    files += [
        (n, "products", text.encode("latin-1"))
        for n, text in enumerate(PRODUCT_FILES, 1)
    ]
    files += [(3, "products", None), (3, "long", create_workbook([HEADERS["long"]]))]
    tables["uploads"] = [
        (upload_id, edition, kind, "file", generator.instant([0, 1]), payload)
        for upload_id, (edition, kind, payload) in enumerate(files)
    ]
    return write_tables(output_dir, **tables)
