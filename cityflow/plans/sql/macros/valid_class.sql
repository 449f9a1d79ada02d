$1 IN ('Réseau de distribution principale', 'Réseau d''appui', 'Réseau d''armature', 'Réseau national')
