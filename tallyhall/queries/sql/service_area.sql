['BR1', 'BR2', 'BR3', 'CRO', 'CR7', 'SE4', 'SE6', 'SE13', 'SE15', 'SE19', 'SE20', 'SE21', 'SE22',
 'SE23', 'SE24', 'SE25', 'SE26', 'SW2', 'SW18']
