-- The published rule lists. Three-digit codes test the group, and all others the division.
SELECT rule_list, rule_no, string_split(codes, ' ') AS codes, rule_label
FROM (VALUES
    ('alias_1', 1, '21', 'Indústria farmacêutica'),
    ('alias_1', 2, '26', 'Complexo eletrônico'),
    ('alias_1', 3, '304', 'Fabricação de aeronaves'),
    ('alias_1', 4, '29', 'Fab. veícs. automotores, reboqs. e carrocerias'),
    ('alias_1', 5, '325', 'Fab. I&M uso médico e odontolog., arts. óticos'),
    ('alias_1', 6, '28', 'Fab. M&E'),
    ('alias_1', 7, '20', 'Fab. de químicos (exc. farmacêuticos)'),
    ('alias_1', 8, '304', 'Fab. de químicos (exc. farmacêuticos)'),
    ('alias_1', 9, '27', 'Fab. máqs., apars. e maters. elétricos'),
    ('alias_1', 10, '255', 'Fab. equip. bélicos pesados, armas e munição'),
    ('alias_1', 11, '303 305 309', 'Fab. de veícs. ferrov., militares e não espec.'),
    ('alias_1', 12, '22', 'Fab. prods. borracha e mat. plástico'),
    ('alias_1', 13, '321 322 323 324 329', 'Fab. bens diversos (exc. I&M)'),
    ('alias_1', 14, '23', 'Fab. prods. minerais não-metáls.'),
    ('alias_1', 15, '24', 'Metalurgia'),
    ('alias_1', 16, '301', 'Fab. de embarcações'),
    ('alias_1', 17, '33', 'Manutenç., reparaç., intalaç. de M&E'),
    ('alias_1', 18, '13 14 15', 'Fab. têxteis, arts. vestuário, couro e calçados'),
    ('alias_1', 19, '16 17 18 31', 'Fab. prods. madeira, móveis, papel, celulose, impress.'),
    ('alias_1', 20, '10 11 12', 'Fab. bens alimentícios, bebida e fumo'),
    ('alias_1', 21, '251 252 253 254 259', 'Fab. prods. de metal'),
    ('alias_1', 22, '19', 'Fab. coque, prods, derivs. petróleo e biocombs.'),
    ('alias_1', 23, '5 6 7 8 9', 'Indústria Extrativista'),
    ('alias_2', 1, '262 263', 'Material de escritório e informática'),
    ('alias_2', 2, '264', 'Equipamento de rádio, tv e comunicação'),
    ('alias_2', 3, '265 266 267 268', 'Instrumentos médicos, de ótica e precisão'),
    ('regra_atipica', 1, '151 152 153', 'Média Baixa'),
    ('regra_atipica', 2, '154', 'Média'),
    ('regra_atipica', 3, '16', 'Média Baixa'),
    ('regra_atipica', 4, '191 192', 'Média Baixa'),
    ('regra_atipica', 5, '193', 'Média Alta'),
    ('regra_atipica', 6, '20', 'Média Alta'),
    ('regra_atipica', 7, '22', 'Média')
) AS published (rule_list, rule_no, codes, rule_label)
