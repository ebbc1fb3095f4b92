"""Published labels and ordered rule lists. Labels are output values and keep their published spelling."""

from sectorlink.operators.rules import Rule

DIVISION = "cnae_divisao"
GROUP = "cnae_grupo"

# Code length for each hierarchy level column.
NATIONAL_LEVELS = {DIVISION: 2, GROUP: 3, "cnae_classe": 4}
INTERNATIONAL_LEVELS = {"isic_divisao": 2, "isic_grupo": 3, "isic_classe": 4}

# Code lengths in the CNAE taxonomy itself, where class codes include the check digit.
LISTED_LEVELS = {DIVISION: 2, GROUP: 3, "cnae_classe": 5, "cnae_subclasse": 7}
DIVISION_WIDTH, GROUP_WIDTH, CLASS_WIDTH, SUBCLASS_WIDTH = LISTED_LEVELS.values()

# Level name by CNAE code length. The check digit is optional for class codes.
LEVEL_NAMES = {2: "divisao", 3: "grupo", 4: "classe", 5: "classe", 7: "subclasse"}

MANUFACTURING_SECTION = "C"

# Status labels for one-to-one edges and for all other edges.
TYPICAL = "típica"
NOT_TYPICAL = "não típica"

# Education and health divisions, which national accounts split by ownership, and their note.
OWNERSHIP_SPLIT_DIVISIONS = ("85", "86", "87")
OWNERSHIP_TYPES = ("pública", "privada")
OWNERSHIP_NOTE = (
    "Cnae está decomposta em mais de uma atividade do SCN segundo a unidade produtiva "
    "pública/privada"
)

# Short sector names. Two published rules never apply: the second rule for group 304 is shadowed
# by the first, and the division codes in the last rule are missing their leading zero.
SECTOR_RULES = (
    Rule(DIVISION, ["21"], "Indústria farmacêutica"),
    Rule(DIVISION, ["26"], "Complexo eletrônico"),
    Rule(GROUP, ["304"], "Fabricação de aeronaves"),
    Rule(DIVISION, ["29"], "Fab. veícs. automotores, reboqs. e carrocerias"),
    Rule(GROUP, ["325"], "Fab. I&M uso médico e odontolog., arts. óticos"),
    Rule(DIVISION, ["28"], "Fab. M&E"),
    Rule(DIVISION, ["20"], "Fab. de químicos (exc. farmacêuticos)"),
    Rule(GROUP, ["304"], "Fab. de químicos (exc. farmacêuticos)"),
    Rule(DIVISION, ["27"], "Fab. máqs., apars. e maters. elétricos"),
    Rule(GROUP, ["255"], "Fab. equip. bélicos pesados, armas e munição"),
    Rule(
        GROUP, ["303", "305", "309"], "Fab. de veícs. ferrov., militares e não espec."
    ),
    Rule(DIVISION, ["22"], "Fab. prods. borracha e mat. plástico"),
    Rule(GROUP, ["321", "322", "323", "324", "329"], "Fab. bens diversos (exc. I&M)"),
    Rule(DIVISION, ["23"], "Fab. prods. minerais não-metáls."),
    Rule(DIVISION, ["24"], "Metalurgia"),
    Rule(GROUP, ["301"], "Fab. de embarcações"),
    Rule(DIVISION, ["33"], "Manutenç., reparaç., intalaç. de M&E"),
    Rule(
        DIVISION, ["13", "14", "15"], "Fab. têxteis, arts. vestuário, couro e calçados"
    ),
    Rule(
        DIVISION,
        ["16", "17", "18", "31"],
        "Fab. prods. madeira, móveis, papel, celulose, impress.",
    ),
    Rule(DIVISION, ["10", "11", "12"], "Fab. bens alimentícios, bebida e fumo"),
    Rule(GROUP, ["251", "252", "253", "254", "259"], "Fab. prods. de metal"),
    Rule(DIVISION, ["19"], "Fab. coque, prods, derivs. petróleo e biocombs."),
    Rule(DIVISION, ["5", "6", "7", "8", "9"], "Indústria Extrativista"),
)

# Subsector names within the electronics division.
ELECTRONICS_RULES = (
    Rule(GROUP, ["262", "263"], "Material de escritório e informática"),
    Rule(GROUP, ["264"], "Equipamento de rádio, tv e comunicação"),
    Rule(
        GROUP, ["265", "266", "267", "268"], "Instrumentos médicos, de ótica e precisão"
    ),
)

# Manually assigned R&D-intensity classes. These are fallbacks and never override the bridge.
EXCEPTION_RULES = (
    Rule(GROUP, ["151", "152", "153"], "Média Baixa"),
    Rule(GROUP, ["154"], "Média"),
    Rule(DIVISION, ["16"], "Média Baixa"),
    Rule(GROUP, ["191", "192"], "Média Baixa"),
    Rule(GROUP, ["193"], "Média Alta"),
    Rule(DIVISION, ["20"], "Média Alta"),
    Rule(DIVISION, ["22"], "Média"),
)

# Rule lists keyed by output column.
MAIN_ALIAS_RULES = {"alias_1": SECTOR_RULES}
ALIAS_RULES = {**MAIN_ALIAS_RULES, "alias_2": ELECTRONICS_RULES}
ALL_RULES = {**ALIAS_RULES, "regra_atipica": EXCEPTION_RULES}
